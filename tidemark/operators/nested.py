"""Nested payloads -> flat rows: flatten, unnest, aligned explode, schema conforming."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> str:
    """Back-quote a column name so dots and blanks in it are literal."""
    return "`" + name.replace("`", "``") + "`"


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Repeat until flat: a struct becomes ``parent<sep>child`` columns in its place,
    an array becomes one row per element (an empty or NULL array gives one NULL
    row) and sibling arrays therefore multiply.  Maps pass through untouched.

    Raises ``ValueError`` when a flattened name collides with an existing column.
    """
    while True:
        fields = df.schema.fields
        target = next(
            (f for f in fields if isinstance(f.dataType, (T.StructType, T.ArrayType))), None
        )
        if target is None:
            return df
        names = [f.name for f in fields]
        cols = []
        if isinstance(target.dataType, T.StructType):
            children = [f"{target.name}{sep}{c.name}" for c in target.dataType.fields]
            clash = set(children) & (set(names) - {target.name})
            if clash:
                raise ValueError(f"flatten: {sorted(clash)} already exist")
            for f in fields:
                if f.name == target.name:
                    cols.extend(
                        F.col(q(target.name)).getField(c.name).alias(child)
                        for c, child in zip(target.dataType.fields, children)
                    )
                else:
                    cols.append(F.col(q(f.name)))
        else:
            for f in fields:
                cols.append(
                    F.explode_outer(q(f.name)).alias(f.name)
                    if f.name == target.name
                    else F.col(q(f.name))
                )
        df = df.select(*cols)


def unnest_records(
    df: DataFrame,
    array_col: str,
    fields: Mapping[str, str],
    keep: Iterable[str] = (),
    pos: str | None = None,
) -> DataFrame:
    """One row per element of ``array_col``; an empty or NULL array gives no row.

    ``fields`` maps output names to paths inside an element (``main.temp``);
    a path through an array (``weather.id``) yields the array of that field.
    ``pos`` names a 1-based element position column when given.
    """
    keep = list(keep)
    # pull each path out as an array first (list.main.temp -> array<double>):
    # field extraction lets the scan read only these nested fields
    arrays = [
        _array_path(F.col(q(array_col)), df.schema[array_col].dataType, path.split(".")).alias(name)
        for name, path in fields.items()
    ]
    gen = F.posexplode(F.arrays_zip(*arrays)).alias("_pos", "_el")
    exploded = df.select(*[F.col(q(c)) for c in keep], gen)
    out = [F.col(q(c)) for c in keep]
    if pos:
        out.append((F.col("_pos") + 1).cast("int").alias(pos))
    out.extend(F.col("_el").getField(name).alias(name) for name in fields)
    return exploded.select(*out)


def _array_path(expr, dtype, parts):
    """Field ``parts`` of every element of an array column, kept as an array.

    One level of array takes a plain field access (which the Parquet scan can
    prune); an array nested inside the elements is mapped with ``transform``.
    """
    elem = dtype.elementType
    for i, part in enumerate(parts):
        if isinstance(elem, T.ArrayType):
            rest, inner = parts[i:], elem
            return F.transform(expr, lambda x: _array_path(x, inner, rest))
        expr = expr.getField(part)
        elem = elem[part].dataType
    return expr


def explode_aligned(
    df: DataFrame, cols: Mapping[str, str], pos: str | None = None
) -> DataFrame:
    """Unnest parallel arrays together: element i of each array lands in row i.

    ``cols`` maps output names to the array columns.  k conditions give k rows,
    not k to the power of the array count.  An empty or NULL set of arrays gives
    one row with NULLs, and ``pos`` (1-based, when given) is NULL there.
    """
    others = [c for c in df.columns if c not in cols.values()]
    zipped = F.arrays_zip(*[F.col(q(src)).alias(name) for name, src in cols.items()])
    gen = F.posexplode_outer(zipped).alias("_pos", "_z")
    out = df.select(*[F.col(q(c)) for c in others], gen)
    sel = [F.col(q(c)) for c in others]
    if pos:
        sel.append((F.col("_pos") + 1).cast("int").alias(pos))
    sel.extend(F.col("_z").getField(name).alias(name) for name in cols)
    return out.select(*sel)


def conform_schema(df: DataFrame, schema: T.StructType | Iterable[tuple[str, str]]) -> DataFrame:
    """Select exactly ``schema``: present columns are ``try_cast`` to their type,
    absent ones become typed NULLs, so a batch without ``rain`` still loads.  A value
    outside its type's range is NULL, also a double too large for a float."""
    pairs = (
        [(f.name, f.dataType) for f in schema.fields]
        if isinstance(schema, T.StructType)
        else list(schema)
    )
    present = dict(df.dtypes)

    def conformed(name, kind):
        if name not in present:
            return F.lit(None).cast(kind)
        value = F.col(q(name)).try_cast(kind)
        if present[name] == "double" and kind in ("float", T.FloatType()):
            return F.when((F.abs(value) < float("inf")) | (F.abs(F.col(q(name))) == float("inf")) | F.isnan(value), value)
        return value

    return df.select(*[conformed(n, t).alias(n) for n, t in pairs])
