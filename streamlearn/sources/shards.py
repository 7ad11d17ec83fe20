"""Image shards: parallel lists of images and labels, one row per shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIXELS = 48


def positions(*arrays: Column) -> Column:
    """0 .. L-1 with L the longest of the arrays (empty when all are empty)."""
    n = F.greatest(*[F.coalesce(F.size(a), F.lit(0)) for a in arrays])
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def unpack_labelled_arrays(
    shards: DataFrame, data_col: str, label_col: str, keep: tuple[str, ...] = ("shard_id", "split", "shard_no")
) -> DataFrame:
    """One row per position of parallel ``data`` and ``label`` lists.

    Positions run to the longer list; past the end of either list the value
    is NULL. Columns: keep[0], pos, keep[1:]..., image, label.
    """
    return shards.select(
        *keep, data_col, label_col,
        F.explode(positions(F.col(data_col), F.col(label_col))).alias("pos"),
    ).select(
        keep[0],
        F.col("pos").cast("int"),
        *keep[1:],
        F.get(data_col, F.col("pos")).alias("image"),
        F.get(label_col, F.col("pos")).alias("label"),
    )


def unpack_pixel_shards(shards: DataFrame) -> DataFrame:
    """One row per (shard_id, pos): image data[pos] and label labels[pos]."""
    return unpack_labelled_arrays(shards, "data", "labels")


def unpack_sprite_shards(shards: DataFrame) -> DataFrame:
    """One row per (shard_id, pos): nested image img[pos] and label[pos]."""
    return unpack_labelled_arrays(shards, "img", "label")


def pixel_fields(image: Column, width: int = PIXELS) -> list[Column]:
    """``feature0 .. feature{width-1}``: the image's values by index."""
    return [F.get(image, i).alias(f"feature{i}") for i in range(width)]


def widen_pixels(images: DataFrame, width: int = PIXELS) -> DataFrame:
    """Spread each flat image over ``width`` integer columns next to its label."""
    return images.select("shard_id", "pos", *pixel_fields(F.col("image"), width), "label")
