"""Schema evolution as DataFrame transforms.

Plain Parquet tables take no ``ALTER TABLE``: columns are added, retyped,
annotated and dropped in the frame before it is written. Declared attributes
(default, length, comment, nullability) travel in field metadata, which the
Parquet writer stores with the schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_column(
    df: DataFrame,
    name: str,
    dtype: T.DataType | str,
    default=None,
    after: str | None = None,
    comment: str | None = None,
    max_length: int | None = None,
    required: bool = False,
    int32: bool = False,
) -> DataFrame:
    """Add ``name`` holding ``default`` (cast to ``dtype``), placed after
    ``after`` (last when omitted), with its declared attributes as metadata."""
    if name in df.columns:
        raise ValueError(f"column {name} exists")
    meta = {k: v for k, v in (("default", default), ("comment", comment), ("max_length", max_length)) if v is not None}
    meta |= {k: True for k, v in (("required", required), ("int32", int32)) if v}
    new = F.lit(default).cast(dtype).alias(name, metadata=meta)
    cols = [F.col(c) for c in df.columns]
    pos = len(cols) if after is None else df.columns.index(after) + 1
    return df.select(*cols[:pos], new, *cols[pos:])


def change_type(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """Retype ``name`` in place, keeping its position and metadata."""
    meta = df.schema[name].metadata
    return df.select(
        *[F.col(c).cast(dtype).alias(c, metadata=meta) if c == name else F.col(c) for c in df.columns]
    )


def set_attributes(df: DataFrame, name: str, **attributes) -> DataFrame:
    """Set declared attributes of ``name`` (``default``, ``comment``,
    ``max_length``, ``required``); ``None`` removes one."""
    meta = dict(df.schema[name].metadata)
    for key, value in attributes.items():
        if value is None:
            meta.pop(key, None)
        else:
            meta[key] = value
    return df.withMetadata(name, meta)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Remove ``name``; a missing column is an error, as in the database."""
    if name not in df.columns:
        raise ValueError(f"no column {name}")
    return df.drop(name)


@dataclass(frozen=True)
class Patch:
    """One change of one column: ``add``, ``retype`` (type or length), ``attributes`` or ``drop``."""

    kind: str
    column: str
    dtype: T.DataType | None = None
    after: str | None = None
    attributes: dict = field(default_factory=dict)


ATTRIBUTES = ("default", "comment", "max_length", "required", "int32")


def derive_patches(old: T.StructType, new: T.StructType) -> list[Patch]:
    """The patches that turn a table of schema ``old`` into one of ``new``, in the order to apply them.

    Drops come first, so that a column can give its name to another one. Then each
    column of ``new`` follows the one before it. Columns are matched by name.
    """
    patches = [Patch("drop", name) for name in old.names if name not in new.names]
    before = None
    for f in new.fields:
        wanted = {k: f.metadata[k] for k in ATTRIBUTES if k in f.metadata}
        if f.name not in old.names:
            patches.append(Patch("add", f.name, f.dataType, before, wanted))
        else:
            had = old[f.name]
            known = {k: had.metadata[k] for k in ATTRIBUTES if k in had.metadata}
            changed = {k: wanted.get(k) for k in ATTRIBUTES if wanted.get(k) != known.get(k)}
            if had.dataType != f.dataType or "max_length" in changed:
                patches.append(Patch("retype", f.name, f.dataType, attributes=changed))
            elif changed:
                patches.append(Patch("attributes", f.name, attributes=changed))
        before = f.name
    return patches


def apply_patches(df: DataFrame, patches: list[Patch]) -> DataFrame:
    """``df`` after ``patches``. Added columns hold their default; kept ones keep their values and places."""
    for p in patches:
        if p.kind == "drop":
            df = drop_column(df, p.column)
        elif p.kind == "add":
            first = p.after is None
            df = add_column(df, p.column, p.dtype, after=p.after, **p.attributes)
            if first:
                df = df.select(p.column, *[c for c in df.columns if c != p.column])
        else:
            if p.kind == "retype":
                df = change_type(df, p.column, p.dtype)
            df = set_attributes(df, p.column, **p.attributes)
    return df


def schema_rows(schema: T.StructType, table: str) -> list[tuple]:
    """One tuple per column: table, position, name, type, declared attributes."""
    rows = []
    for pos, f in enumerate(schema.fields, start=1):
        m = f.metadata or {}
        rows.append(
            (
                table,
                pos,
                f.name,
                f.dataType.simpleString(),
                bool(m.get("required", False)),
                m.get("max_length"),
                None if m.get("default") is None else str(m.get("default")),
                m.get("comment"),
                m.get("change"),
            )
        )
    return rows
