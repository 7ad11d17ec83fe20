"""Jobs that look into the stored linear models: their words and their progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlearn.functions.hashing import bucket_of, md5_signed_hash, sign_of
from streamlearn.functions.labels import HAM
from streamlearn.operators.metrics import with_metrics
from streamlearn.operators.model_store import latest_committed, weight_rows
from streamlearn.plans.classifiers import MODEL_FIELDS
from streamlearn.plans.inputs import clean_token_columns, english_stop_words, labelled_messages, message_features
from streamlearn.sources.tables import read_table


def _by_model(columns: dict[str, str]) -> Column:
    """One struct per linear model, with the named column of the field that it reads."""
    return F.explode(F.array(*(F.struct(F.lit(m).alias("model"), F.col(columns[f]).alias("tokens")) for m, f in MODEL_FIELDS.items())))


def explain_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words behind the weights of the newest stored models, and how far each speaks for spam.

    Words that share a hashed feature share its weight, so ``n_sharing`` says how
    many there are. ``effect`` is above 0 for words that speak for spam.
    """
    messages = clean_token_columns(labelled_messages(spark, data_dir), english_stop_words(spark, data_dir))
    rows = messages.select("label", _by_model({"subject": "subject_tokens", "body": "body_tokens"}).alias("m"))
    tokens = rows.select("label", "m.model", F.explode(F.array_distinct("m.tokens")).alias("token")).groupBy("model", "token").agg(
        F.count_if(F.col("label") != HAM).alias("n_spam"), F.count_if(F.col("label") == HAM).alias("n_ham")
    )
    hashed = md5_signed_hash(F.col("token"))
    tokens = tokens.withColumn("feature", bucket_of(hashed)).withColumn("sign", sign_of(hashed))
    # A feature's share of the distinct words: few even for a large vocabulary.
    tokens = tokens.withColumn("n_sharing", F.count("*").over(Window.partitionBy("model", "feature")))

    newest = latest_committed(read_table(spark, data_dir, "model_versions")).select("version_id", "model")
    weights = weight_rows(read_table(spark, data_dir, "model_weights").where("label = 'spam' and feature is not null and weight <> 0"))
    # One row per model is broadcast.
    weights = weights.join(F.broadcast(newest), "version_id").select("model", "feature", "weight")
    return tokens.join(weights, ["model", "feature"]).select(
        "model", "token", "feature", (F.col("sign") * F.col("weight")).alias("effect"), "n_spam", "n_ham", "n_sharing"
    )


def model_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of every committed version of the runs whose models are in use.

    Only messages that share a feature with a version are scored one by one; for
    all others the version's intercept decides.
    """
    versions = read_table(spark, data_dir, "model_versions")
    runs = latest_committed(versions).select("model", "run_id")
    versions = versions.where("committed_at is not null").join(F.broadcast(runs), ["model", "run_id"], "left_semi")
    versions = versions.dropDuplicates(["version_id"]).select("version_id", "model", "run_id", "version", "last_batch")
    weights = weight_rows(read_table(spark, data_dir, "model_weights").where("label = 'spam'")).join(
        versions.select("version_id", "model"), "version_id"
    )
    bias = weights.where("feature is null").groupBy("version_id").agg(F.sum("weight").alias("bias"))

    messages, features = message_features(spark, data_dir)
    test = messages.where("split = 'test'").select("msg_id", "label")
    n_ham, n_spam = test.agg(F.count_if(F.col("label") == HAM), F.count_if(F.col("label") != HAM)).first()
    model = F.create_map(*(F.lit(x) for m, field in MODEL_FIELDS.items() for x in (field, m)))
    features = features.where("split = 'test'").select("msg_id", model[F.col("field")].alias("model"), "feature", "value")
    dots = features.join(weights, ["model", "feature"]).groupBy("version_id", "msg_id").agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
    intercept = F.coalesce("bias", F.lit(0.0))
    scored = dots.join(bias, "version_id", "left").withColumn("spam", F.col("dot") + intercept > 0).join(test, "msg_id")
    is_ham = F.col("label") == HAM
    met = scored.groupBy("version_id").agg(
        F.count_if(is_ham).alias("ham"), F.count_if(is_ham & F.col("spam")).alias("ham_as_spam"),
        F.count_if(~is_ham).alias("spam"), F.count_if(~is_ham & F.col("spam")).alias("spam_as_spam"),
    )
    number = lambda name: F.coalesce(name, F.lit(0))
    others = lambda n, name: F.when(intercept > 0, F.lit(n) - number(name)).otherwise(0)
    counts = versions.join(met, "version_id", "left").join(bias, "version_id", "left").withColumns(
        {"fn": number("ham_as_spam") + others(n_ham, "ham"), "tn": number("spam_as_spam") + others(n_spam, "spam")}
    )
    counts = counts.withColumns({"tp": F.lit(n_ham) - F.col("fn"), "fp": F.lit(n_spam) - F.col("tn")})
    return with_metrics(counts).select(
        "version_id", "model", "run_id", "version", "last_batch", F.lit(n_ham + n_spam).cast("bigint").alias("n"),
        *(F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")), "precision", "recall", "f1", "accuracy",
    )
