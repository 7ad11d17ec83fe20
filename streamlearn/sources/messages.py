"""Labelled messages: the common input of every classifier and cluster job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.functions.labels import normalise_label
from streamlearn.functions.text import guard_missing_text, trim_space

CLASSIFIER_DATASET = "spam"


def clean_labelled_messages(messages: DataFrame, dataset: str = CLASSIFIER_DATASET) -> DataFrame:
    """Messages of one dataset with normalised labels and guarded text.

    Keeps rows whose label normalises to ``spam`` or ``ham``; NULL, ``NaN`` and
    ``"NaN"`` subjects and bodies become empty text. Copies stay separate rows.
    Columns: msg_id, split, line_no, subject, body, label.
    """
    return _with_label(messages, dataset, normalise_label("label"))


def clean_categorised_messages(messages: DataFrame, dataset: str) -> DataFrame:
    """Messages of a dataset with any number of categories, with guarded text.

    Labels are trimmed and lower-cased; rows whose label is missing, empty or ``nan``
    are dropped. Columns as in ``clean_labelled_messages``.
    """
    label = F.lower(trim_space("label"))
    return _with_label(messages, dataset, F.when(~label.isin("", "nan"), label))


def _with_label(messages: DataFrame, dataset: str, label: Column) -> DataFrame:
    return (
        messages.where(F.col("dataset") == dataset)
        .select(
            "msg_id",
            "split",
            "line_no",
            guard_missing_text("subject").alias("subject"),
            guard_missing_text("body").alias("body"),
            label.alias("label"),
        )
        .where(F.col("label").isNotNull())
    )
