"""Raw statistics API responses: classification and decoding of the first result set.

A response is ``{"resource", "parameters", "resultSets": [{"name", "headers", "rowSet"}, ...]}``.
Only the first result set is stored. Every fetch is classified without a Python worker:

* ``usable``: HTTP 200, one JSON object, a first result set with a headers list and a
  non-empty rowSet whose rows are all as long as the headers;
* ``empty``: the same, but the rowSet is empty (a load skips it, so the old slice stays);
* ``malformed``, with a ``reason``: ``http_status`` (not 200), ``not_json`` (not one JSON
  object), or ``bad_shape`` (no result set, no headers or rowSet list, or a row whose
  length differs from the headers).

Cells are read as text and typed by header name, so that responses whose header lists
differ between seasons decode into the same columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}

_OBJECT = T.StructType([T.StructField("resultSets", T.StringType())])
_FIELD = T.StructType([T.StructField("value", _OBJECT), T.StructField("_corrupt_record", T.StringType())])
_FIRST_SET = T.StructType(
    [
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("rowSet", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

USABLE, EMPTY, MALFORMED = "usable", "empty", "malformed"


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``status``, ``reason``, ``headers``, ``rows`` (first rowSet, cells as text) and ``n_rows``.

    The payload is parsed once for validity and once for its first result set; nothing
    is collected, so the check runs in parallel over any number of fetches.
    """
    # The reader ignores what follows one complete value. As the only item of a list and as the
    # value of a field, an object must be complete and alone.
    listed = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), T.ArrayType(_OBJECT), STRICT_JSON)
    field = F.from_json(
        F.concat(F.lit('{"value":'), "payload", F.lit("}")), _FIELD, {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt_record"}
    )
    first = F.from_json(F.get_json_object(F.col("payload"), "$.resultSets[0]"), _FIRST_SET, STRICT_JSON)
    # The two parses are produced by a generator: later filters on the status cannot be
    # pushed below it, so the optimizer never copies the parsing into each predicate.
    parsed = payloads.select(
        *payloads.columns, F.inline(F.array(F.struct(listed.alias("_list"), field.alias("_field"), first.alias("_first"))))
    )
    is_object = F.coalesce(
        (F.size("_list") == 1)
        & F.get("_list", F.lit(0)).isNotNull()
        & F.col("_field.value").isNotNull()
        & F.col("_field._corrupt_record").isNull(),
        F.lit(False),
    )
    staged = parsed.withColumn("_is_object", is_object)
    headers = F.when(F.col("_is_object"), F.col("_first.headers"))
    rows = F.when(F.col("_is_object"), F.col("_first.rowSet"))
    aligned = F.forall(rows, lambda r: F.size(r) == F.size(headers))
    shaped = headers.isNotNull() & rows.isNotNull() & F.coalesce(aligned, F.lit(False))
    reason = (
        F.when(F.col("http_status") != 200, "http_status")
        .when(~F.col("_is_object"), "not_json")
        .when(~shaped, "bad_shape")
    )
    status = F.when(reason.isNotNull(), MALFORMED).when(F.size(rows) == 0, EMPTY).otherwise(USABLE)
    return (
        staged.withColumn("reason", reason)
        .withColumn("status", status)
        .withColumn("headers", F.when(shaped, headers))
        .withColumn("rows", F.when(shaped, rows))
        .withColumn("n_rows", F.when(shaped, F.size(rows)).cast("bigint"))
        .drop("_list", "_field", "_first", "_is_object")
    )


def typed_cell(text: Column, data_type: T.DataType) -> Column:
    """A JSON cell's text as ``data_type``: whole numbers written '110.0' become integers."""
    if isinstance(data_type, T.LongType):
        exact = text.try_cast("decimal(38,6)")
        return F.when(exact == F.floor(exact), exact.try_cast("bigint"))
    if isinstance(data_type, T.DoubleType):
        return text.try_cast("double")
    if isinstance(data_type, T.TimestampNTZType):
        return text.try_cast("timestamp_ntz")
    return text


def decode_first_result_set(fetches: DataFrame, columns: Mapping[str, T.DataType], keep: list[str]) -> DataFrame:
    """One row per rowSet row of each fetch, cells taken by header name; absent headers give NULL.

    ``fetches`` carries ``headers`` and ``rows`` from ``classify_payloads``. Header
    positions are found once per fetch, before the rows are exploded.
    """
    positions = [F.array_position("headers", name).cast("int").alias(f"_pos_{i}") for i, name in enumerate(columns)]
    exploded = fetches.select(*keep, *positions, F.explode("rows").alias("_row"))
    cells = []
    for i, (name, data_type) in enumerate(columns.items()):
        pos = F.col(f"_pos_{i}")
        text = F.when(pos > 0, F.try_element_at(F.col("_row"), pos))
        cells.append(typed_cell(text, data_type).alias(name))
    return exploded.select(*keep, *cells)


def one_copy_per_fetch(payloads: DataFrame) -> DataFrame:
    """One stored row per ``fetch_id``, for tables whose rows equal in ``fetch_id`` are copies.

    When the rows come straight from files, each row's position (file and row index) is
    known: only the positions of the extra copies are found (an aggregate over ids and
    positions, no payload text) and removed by an anti join, which Spark broadcasts when
    that list is small and shuffles otherwise. Other inputs fall back to a shuffle of
    whole rows by ``fetch_id``.
    """
    try:
        tagged = payloads.withColumn("_copy_file", F.col("_metadata.file_path")).withColumn(
            "_copy_row", F.col("_metadata.row_index")
        )
    except AnalysisException:
        return payloads.dropDuplicates(["fetch_id"])
    positions = tagged.select("fetch_id", "_copy_file", "_copy_row")
    kept = positions.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.min(F.struct("_copy_file", "_copy_row")).alias("_keep")
    ).where(F.col("_copies") > 1)
    extra = (
        positions.join(kept, "fetch_id")
        .where(F.struct("_copy_file", "_copy_row") != F.col("_keep"))
        .select("_copy_file", "_copy_row")
    )
    return tagged.join(extra, ["_copy_file", "_copy_row"], "left_anti").drop("_copy_file", "_copy_row")
