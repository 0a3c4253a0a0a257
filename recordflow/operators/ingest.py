"""Delimited-text ingest: typed rows by position, with a quarantine for the rest.

Every input row is classified once as 'valid', 'blank', 'header' or
'invalid'. The typed table and the quarantine are two filters of that single
classification, so they always partition the input: valid plus quarantined
rows equal the input rows. Each cast is guarded inside its own expression, so
the outcome never depends on where the optimizer places filters, and no bad
value can fail the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.parse import to_bigint, to_int
from recordflow.functions.text import fields, strip_cr

VALID = "valid"
BLANK = "blank"
HEADER = "header"
INVALID = "invalid"


@dataclass(frozen=True)
class Field:
    """A field taken by one-based position.

    kind is 'string' (verbatim), 'int', 'bigint', or a function from the raw
    field to a parsed column that is null when the text does not parse.
    A required field that is absent or does not parse makes the line invalid;
    an optional one just becomes null.
    """

    name: str
    position: int
    kind: str | Callable[[Column], Column] = "string"
    required: bool = True
    allow_null: Callable[[Column], Column] | None = None


_PARSERS = {"int": to_int, "bigint": to_bigint, "string": lambda c: c}


@dataclass(frozen=True)
class Parsed:
    """Outcome of an ingest: every input row with its status and typed fields."""

    checked: DataFrame
    typed: Sequence[str]
    raw: Sequence[str]
    status: str = field(default="status")
    drops_header: bool = False

    @property
    def valid(self) -> DataFrame:
        """The typed table: one row per valid line."""
        return self.checked.where(F.col(self.status) == VALID).select(*self.typed)

    @property
    def quarantine(self) -> DataFrame:
        """Rows that did not parse, with their raw columns and the reason.

        Where the layout drops headers, header lines are in neither output.
        """
        bad = self.checked.where(F.col(self.status) != VALID)
        if self.drops_header:
            bad = bad.where(F.col(self.status) != HEADER)
        return bad.select(*self.raw, F.col(self.status).alias("reason"))

    def write(self, path: str, mode: str = "error") -> tuple[str, str]:
        """Write the typed table and the quarantine as two columnar tables under 'path'.

        Each holds its own columns only, and both exist even when empty.
        Returns the two paths.
        """
        good, bad = f"{path}/valid", f"{path}/quarantine"
        self.valid.write.mode(mode).parquet(good)
        self.quarantine.write.mode(mode).parquet(bad)
        return good, bad


def ingest_delimited(
    lines: DataFrame,
    sep: str,
    layout: Sequence[Field],
    min_fields: int,
    header: str | None = None,
    keep: Sequence[str] = (),
    value: str = "value",
    strip: bool = True,
    drops_header: bool = False,
) -> Parsed:
    """Type delimited lines by position.

    One trailing CR is removed, then the line is split on the literal
    separator, keeping empty fields; there is no quoting. Lines equal to
    'header' (when given) are marked as headers wherever they occur, empty
    lines as blank; with 'drops_header', headers stay out of the quarantine. A line is valid when it has at least 'min_fields' fields
    and every required field parses. Fields beyond the layout are ignored.
    Columns in 'keep' are carried to both outputs unchanged.
    """
    keep = list(keep)
    carried = [F.col(c) for c in keep if c != value] + [F.col(value)]
    # The line is split inside a one-row generator. Spark pushes no filter below
    # a generator, so a filter on the outcome doesn't split the line again for
    # every field it reads.
    line = strip_cr(F.col(value)) if strip else F.col(value)
    staged = lines.select(*carried, line.alias("_line"))
    positions = sorted({f.position for f in layout})

    def taken(split: Column) -> Column:
        return F.struct(F.size(split).alias("_n"), *[F.get(split, F.lit(p - 1)).alias(f"_f{p}") for p in positions])

    staged = staged.select("*", F.inline(F.transform(F.array(fields(F.col("_line"), sep)), taken)))
    parsed: dict[str, Column] = {}
    for f in layout:
        parser = _PARSERS[f.kind] if isinstance(f.kind, str) else f.kind
        parsed[f.name] = parser(F.col(f"_f{f.position}"))
    staged = staged.select("*", *[c.alias(name) for name, c in parsed.items()])
    ok = F.col("_n") >= F.lit(min_fields)
    for f in layout:
        if f.required:
            present = F.col(f.name).isNotNull()
            if f.allow_null is not None:
                present = present | f.allow_null(F.col(f"_f{f.position}"))
            ok = ok & F.coalesce(present, F.lit(False))
    status = F.when(F.col("_line") == "", F.lit(BLANK))
    if header is not None:
        status = status.when(F.col("_line") == F.lit(header), F.lit(HEADER))
    status = status.when(ok, F.lit(VALID)).otherwise(F.lit(INVALID))
    checked = staged.select(
        *[F.col(c) for c in keep if c != value],
        F.col(value),
        *[F.col(name) for name in parsed],
        status.alias("status"),
    )
    typed_cols = [f.name for f in layout] + [c for c in keep if c != value]
    raw_cols = [value] + [c for c in keep if c != value]
    return Parsed(checked=checked, typed=typed_cols, raw=raw_cols, drops_header=drops_header)


def ingest_where(
    lines: DataFrame,
    sep: str,
    select_position: int,
    select_value: str,
    layout: Sequence[Field],
    min_fields: int,
    value: str = "value",
) -> Parsed:
    """Select lines by one raw field, then type only the selected ones.

    Lines with fewer than min_fields fields or whose raw field at
    select_position differs from select_value are skipped (headers included)
    and never checked. Selected lines that do not type go to the quarantine.
    The selection is a plain filter on the raw text, so it is applied before
    any cast can see an unselected line.
    """
    arr = fields(strip_cr(F.col(value)), sep)
    selected = lines.where((F.size(arr) >= min_fields) & (F.get(arr, select_position - 1) == F.lit(select_value)))
    return ingest_delimited(selected, sep, layout, min_fields, value=value)
