"""Constraint checks as set-based Spark jobs.

A typed table's constraints (required columns, types, text lengths, foreign keys and the
primary key) are checked over the whole raw extract at once. Every raw row gets an array of
rejection codes:

* `null:<column>`   a required column is NULL after the missing-value rule,
* `type:<column>`   text that the column's parser cannot read,
* `length:<column>` text longer than its limit even after trailing blanks are cut,
* `fk:<column>`     a non-NULL reference with no accepted parent row,
* `duplicate_key`   a valid row whose key an earlier valid row already holds.

Foreign keys are checked with left joins, against the accepted parent keys or, for large tables,
against the references known to have no parent (`lost_references`): finding those shuffles keys
only, and they are a small part of all. Rows whose reference is NULL pass, and their join keys are
spread so that they do not all meet in one shuffle partition. The primary-key rule runs last, over rows with no other code, so a
rejected row never claims a key. Keys held by several valid rows are found with a grouped
`min` of the stored position (a hash aggregate with map-side combine, so a key held by a third
of all rows still reduces before the shuffle). Only these keys, a small part of all, are joined
back to tell winners from losers, so unrepeated rows need no shuffle while that part is small.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.functions import cleaning as C
from velomart.operators.id_sets import BLOCK, block_of, is_in
from velomart.schema import (
    DATE_TEXT,
    DISCOUNT,
    ID,
    INT,
    TIMESTAMP,
    DISCOUNT_TYPE,
    FLAG,
    INTEGER_TEXT,
    PRICE,
    PRICE_TYPE,
    SPARK_TYPE,
    TEXT,
    TableSpec,
)
from velomart.sources.raw import ROW

CODES = "codes"
WINNER = "winner_row_number"
DUPLICATE = "duplicate_key"
TYPED_PREFIX = "t__"
#: Whether a row passed every rule but the key rule before `recheck_references`.
WAS_VALID = "was_valid"
# Number of join keys rows without a reference are spread over in foreign-key joins.
NULL_SPREAD = 1024


def typed_name(col: str) -> str:
    return TYPED_PREFIX + col


def typed_value(spec: TableSpec, name: str, raw_type: str | None = None) -> Column:
    """The typed value of one column, computed from its raw text or number.

    Numbers sent as text (CSV extracts) are read like the integer rule: truncated
    decimal text, NULL when unreadable or out of range.
    """
    c = spec.col(name)
    raw = F.col(name)
    if c.kind == TEXT:
        v = C.fit_length(raw, c.max_len) if c.max_len else C.null_if_token(raw)
    elif c.kind == FLAG:
        v = C.to_boolean(raw)
    elif c.kind == INTEGER_TEXT:
        v = C.to_integer(raw)
    elif c.kind == PRICE:
        v = C.to_decimal(raw, PRICE_TYPE)
    elif c.kind == DISCOUNT:
        v = C.to_decimal(raw, DISCOUNT_TYPE)
    elif c.kind == DATE_TEXT:
        v = C.to_date(raw)
    elif raw_type == "string" and c.kind in (ID, INT):
        v = C.to_integer(raw)
        if c.kind == INT:
            v = F.when(v.between(-(2**31), 2**31 - 1), v)
    elif raw_type == "string" and c.kind == TIMESTAMP:
        v = F.try_to_timestamp(F.trim(C.null_if_token(raw)))
    else:
        v = raw
    return v.cast(SPARK_TYPE[c.kind])


def _is_missing(spec: TableSpec, name: str, raw_types: Mapping[str, str]) -> Column:
    if raw_types.get(name) == "string":
        return C.is_null_or_token(name)
    return F.col(name).isNull()


def _local_codes(spec: TableSpec, raw_types: Mapping[str, str]) -> list[Column]:
    """Codes that need nothing but the row itself: null, type and length."""
    codes: list[Column] = []
    for name in spec.required:
        codes.append(F.when(_is_missing(spec, name, raw_types), F.lit(f"null:{name}")))
    for c in spec.columns:
        raw = F.col(c.name)
        text_number = raw_types.get(c.name) == "string" and c.kind in (ID, INT)
        if text_number:
            ok = C.is_null_or_token(raw) | typed_value(spec, c.name, "string").isNotNull()
        elif c.kind == FLAG:
            ok = C.boolean_ok(raw)
        elif c.kind == INTEGER_TEXT:
            ok = C.integer_ok(raw)
        elif c.kind == PRICE:
            ok = C.decimal_ok(raw, PRICE_TYPE)
        elif c.kind == DISCOUNT:
            ok = C.decimal_ok(raw, DISCOUNT_TYPE)
        elif not text_number:
            ok = None
        if ok is not None:
            codes.append(F.when(~ok, F.lit(f"type:{c.name}")))
        if c.kind == TEXT and c.max_len:
            codes.append(F.when(~C.length_ok(raw, c.max_len), F.lit(f"length:{c.name}")))
    return codes


class UnknownColumnError(ValueError):
    """An extract holds a column its table does not have."""


def align_columns(spec: TableSpec, raw: DataFrame) -> DataFrame:
    """Raw columns bound by name: absent columns become NULL, an absent serial key is numbered.

    A key column of id kind that the extract lacks takes the row's stored position, as a
    serial key numbers rows 1 to n in file order. A column the table lacks is an error.
    """
    have = set(raw.columns)
    unknown = [c for c in raw.columns if c not in spec.column_names and c != ROW]
    if unknown:
        raise UnknownColumnError(f"{spec.source} has columns {spec.name} lacks: {unknown}")
    cols = []
    for c in spec.columns:
        if c.name in have:
            cols.append(F.col(c.name))
        elif c.name in spec.key and c.kind == ID:
            cols.append(F.col(ROW).cast("bigint").alias(c.name))
        else:
            cols.append(F.lit(None).cast("string").alias(c.name))
    return raw.select(F.col(ROW), *cols)


def _reference_key(ref: Column) -> Column:
    """The join key of a foreign-key value.

    Rows without a reference would all hash to one shuffle partition; their join key is spread
    over NULL_SPREAD values flagged so that they never match a parent.
    """
    return F.struct(
        ref.isNull().alias("missing"),
        F.coalesce(ref, F.pmod(F.hash(F.col(ROW)), F.lit(NULL_SPREAD)).cast("bigint")).alias("k"),
    )


def lost_references(spec: TableSpec, raw: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """References without an accepted parent row, each once: `reference`, the foreign key's place in the spec, and `key`."""
    raw = align_columns(spec, raw)
    raw_types = dict(raw.dtypes)
    used, known = [], []
    for i, fk in enumerate(spec.foreign_keys):
        place = F.lit(i).alias("reference")
        used.append(F.struct(place, typed_value(spec, fk.column, raw_types[fk.column]).alias("key")))
        known.append(parents[fk.parent].select(place, F.col(fk.parent_column).cast("bigint").alias("key")))
    used = raw.select(F.inline(F.array(*used))).where(F.col("key").isNotNull()).distinct()
    return used.join(reduce(DataFrame.union, known), ["reference", "key"], "left_anti")


def check_rows(
    spec: TableSpec,
    raw: DataFrame,
    parents: Mapping[str, DataFrame] | None,
    lost: DataFrame | None = None,
) -> DataFrame:
    """Raw rows with their typed values and every code except `duplicate_key`.

    `raw` holds the raw columns and `row_number`; `parents` maps each parent table name to
    its accepted typed rows. With `parents=None` only the codes that need nothing but the
    row itself (null, type, length) are computed, without any join. `lost` holds the
    `lost_references` where they are known already. Output columns:
    `row_number`, the raw columns unchanged, `t__<column>` typed values, and `codes`
    (array<string>, possibly empty).
    """
    raw = align_columns(spec, raw)
    raw_types = dict(raw.dtypes)
    df = raw.select(
        F.col(ROW),
        *[F.col(c) for c in spec.column_names],
        *[typed_value(spec, c, raw_types[c]).alias(typed_name(c)) for c in spec.column_names],
        F.array(*_local_codes(spec, raw_types)).alias("_local"),
    )
    fk_codes: list[Column] = []
    for i, fk in enumerate(spec.foreign_keys if parents is not None or lost is not None else ()):
        found, ref = f"_found_{fk.column}", F.col(typed_name(fk.column))
        if lost is None:
            keys = parents[fk.parent].select(F.col(fk.parent_column).cast("bigint").alias("key"))
            wrong = ref.isNotNull() & F.col(found).isNull()
        else:
            keys = lost.where(F.col("reference") == i)
            wrong = F.col(found).isNotNull()
        keys = keys.select(F.struct(F.lit(False).alias("missing"), F.col("key").alias("k")).alias(found))
        df = df.join(keys, _reference_key(ref) == F.col(found), "left")
        fk_codes.append(F.when(wrong, F.lit(f"fk:{fk.column}")))
    codes = F.array_compact(F.concat(F.col("_local"), F.array(*fk_codes))) if fk_codes else F.array_compact(F.col("_local"))
    keep = [ROW, *spec.column_names, *[typed_name(c) for c in spec.column_names]]
    return df.select(*keep, codes.alias(CODES))


def recheck_references(spec: TableSpec, checked: DataFrame, moved: Mapping[str, DataFrame]) -> DataFrame:
    """Checked rows with their codes brought up to date after parents gained or lost rows.

    `moved` maps each foreign-key column concerned to its parent's changed keys: key, and gone,
    which tells lost from new ones. They may also come as id sets: id_block, and the masks gone and
    came. `was_valid` keeps how the rows stood before.
    """
    df = checked.withColumn(WAS_VALID, F.size(CODES) == 0)
    for column, keys in moved.items():
        ref, code = F.col(typed_name(column)), F.lit(f"fk:{column}")
        if BLOCK in keys.columns:
            key, at, flags = BLOCK, block_of(ref), ("gone", "came")
            gone, came = is_in(ref, F.col("_gone")), is_in(ref, F.col("_came"))
        else:
            key, at, flags = "key", ref, ("gone",)
            gone, came = F.col("_gone"), ~F.col("_gone")
        keys = keys.select(F.struct(F.lit(False).alias("missing"), F.col(key).alias("k")).alias("_moved"), *[F.col(c).alias(f"_{c}") for c in flags])
        df = df.join(keys, _reference_key(at) == F.col("_moved"), "left")
        codes = F.when(gone, F.array_union(CODES, F.array(code))).when(came, F.array_remove(CODES, code)).otherwise(F.col(CODES))
        df = df.withColumn(CODES, codes).drop("_moved", "_gone", "_came")
    return df


def _valid(checked: DataFrame) -> DataFrame:
    return checked.where(F.size(CODES) == 0)


def valid_rows(spec: TableSpec, checked: DataFrame) -> DataFrame:
    """Rows that pass every rule but the key rule: `row_number` and the typed columns under their own names."""
    return _valid(checked).select(ROW, *[F.col(typed_name(c)).alias(c) for c in spec.column_names])


def repeated_keys(spec: TableSpec, checked: DataFrame) -> DataFrame:
    """Keys that several valid rows hold, each with the stored position of its first row."""
    keys = [typed_name(k) for k in spec.key]
    found = _valid(checked).groupBy(*keys).agg(F.min(ROW).alias(WINNER), F.count(F.lit(1)).alias("_rows"))
    return found.where("_rows > 1").drop("_rows")


def accepted_rows(spec: TableSpec, checked: DataFrame, repeated: DataFrame) -> DataFrame:
    """The typed table: the first valid row per key, with typed columns under their own names."""
    rows = _valid(checked).join(repeated, [typed_name(k) for k in spec.key], "left")
    first = rows.where(F.col(WINNER).isNull() | (F.col(WINNER) == F.col(ROW)))
    return first.select(*[F.col(typed_name(c)).alias(c) for c in spec.column_names])


def rejected_rows(spec: TableSpec, checked: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rejected raw rows: `row_number`, the raw columns unchanged, `winner_row_number` and `reasons`.

    `reasons` is the sorted list of a row's distinct codes. `duplicate_key` goes only to valid
    rows that lose their key; they also carry the position of the row that holds it.
    """
    flagged = checked.where(F.size(CODES) > 0).select(
        ROW,
        *spec.column_names,
        F.lit(None).cast("bigint").alias(WINNER),
        F.array_sort(F.array_distinct(CODES)).alias("reasons"),
    )
    lost = _valid(checked).join(repeated, [typed_name(k) for k in spec.key]).where(F.col(ROW) != F.col(WINNER))
    return flagged.unionByName(
        lost.select(ROW, *spec.column_names, F.col(WINNER).cast("bigint").alias(WINNER), F.array(F.lit(DUPLICATE)).alias("reasons"))
    )


def moved_rows(spec: TableSpec, rechecked: DataFrame, before: DataFrame, now: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows that left the table through `recheck_references`, and those that came into it.

    `before` and `now` are the repeated keys of then and now. Few rows have such a key; any other
    row came or went by its own codes, so the table as it was isn't needed.
    """
    keys = [typed_name(k) for k in spec.key]
    rows = rechecked.join(before.withColumnRenamed(WINNER, "_before"), keys, "left").join(now.withColumnRenamed(WINNER, "_now"), keys, "left")
    had = F.col(WAS_VALID) & (F.col("_before").isNull() | (F.col("_before") == F.col(ROW)))
    has = (F.size(CODES) == 0) & (F.col("_now").isNull() | (F.col("_now") == F.col(ROW)))
    typed = [F.col(typed_name(c)).alias(c) for c in spec.column_names]
    return rows.where(had & ~has).select(*typed), rows.where(has & ~had).select(*typed)


def code_rows(rejected: DataFrame, table_name: str, prefixes: tuple[str, ...]) -> DataFrame:
    """One row per rejected row and code with one of `prefixes`: table_name, row_number, code."""
    return (
        rejected.select(F.col(ROW), F.explode("reasons").alias("code"))
        .where(F.split_part(F.col("code"), F.lit(":"), F.lit(1)).isin(*prefixes))
        .select(F.lit(table_name).alias("table_name"), F.col(ROW).cast("bigint").alias(ROW), "code")
    )
