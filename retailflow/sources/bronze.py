"""Bronze typing of landed fact rows, with rescue of values that do not fit.

A fact feed has a frozen schema: some columns are typed, the rest stay text.
A non-null value that fails its type becomes null and its original text is
kept in ``_rescued_data``, a JSON object from column name to text. Columns
outside the frozen schema (a field the feed started sending later) are
rescued the same way, so no row and no value is ever dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions import parsing as p

Parser = Callable[[Column], Column]

PARSERS: dict[str, Parser] = {
    "int": p.as_int,
    "bigint": p.as_bigint,
    "double": p.as_double,
    "date": p.as_date,
    "timestamp": p.as_timestamp,
    "decimal(18,2)": lambda c: p.as_decimal(c, p.MONEY),
    "string": lambda c: c,
}


@dataclass(frozen=True)
class BronzeSpec:
    """A fact feed's frozen schema: output columns in order with their types."""

    feed: str
    columns: tuple[tuple[str, str], ...]
    lineage: tuple[str, ...] = ("source_file", "ingest_timestamp")
    # Columns a feed may carry that the frozen schema does not type.
    known_extras: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def output_columns(self) -> list[str]:
        return self.names + ["_rescued_data", *self.lineage]


ORDER_ITEMS_BRONZE = BronzeSpec(
    "order_items",
    (
        ("item_seq", "int"), ("dt", "date"), ("order_ts", "timestamp"),
        ("tax_amount", "decimal(18,2)"), ("order_id", "string"), ("customer_id", "string"),
        ("product_id", "string"), ("quantity", "string"), ("unit_price_currency", "string"),
        ("unit_price", "string"), ("discount_pct", "string"), ("channel", "string"),
        ("coupon_code", "string"),
    ),
    known_extras=("gift_note",),
)
ORDER_RETURNS_BRONZE = BronzeSpec(
    "order_returns",
    (("order_dt", "date"), ("return_ts", "timestamp"), ("order_id", "string"),
     ("reason", "string")),
)
ORDER_SHIPMENTS_BRONZE = BronzeSpec(
    "order_shipments",
    (("order_dt", "date"), ("shipment_id", "string"), ("order_id", "string"),
     ("carrier", "string")),
)
BRONZE_SPECS = {s.feed: s for s in (ORDER_ITEMS_BRONZE, ORDER_RETURNS_BRONZE,
                                    ORDER_SHIPMENTS_BRONZE)}


def rescued_json(pairs: Sequence[tuple[str, Column]], others: Column | None = None) -> Column:
    """JSON object of the non-null (name, text) pairs and of the map ``others``; null when there are none.

    ``to_json`` of a struct leaves null fields out, so no lambda function
    (which Spark cannot compile into generated code) is needed.
    """
    if others is not None:
        known = [part for name, text in pairs for part in (F.lit(name), text.cast("string"))]
        every = F.map_concat(F.coalesce(others, F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))),
                             *[F.create_map(*known)] * bool(known))
        doc = F.to_json(F.map_filter(every, lambda _, text: text.isNotNull()))
    elif pairs:
        doc = F.to_json(F.struct(*[text.cast("string").alias(name) for name, text in pairs]))
    else:
        return F.lit(None).cast("string")
    return F.when(doc != F.lit("{}"), doc)


def type_with_rescue(
    raw: DataFrame,
    spec: BronzeSpec,
    ingest_timestamp: Column | None = None,
    keep: Sequence[str] = (),
    others: str | None = None,
) -> DataFrame:
    """Bronze rows: typed columns, rescued text, ``source_file`` and ingest time.

    ``keep`` names extra lineage columns to carry through (such as the
    landing ``file_time``) for later survivor ordering. ``others`` names a map
    column of further values to rescue, for feeds whose columns differ by row.
    """
    present = set(raw.columns)
    typed, rescued = [], []
    for name, dtype in spec.columns:
        src = F.col(name) if name in present else F.lit(None).cast("string")
        value = PARSERS[dtype](src)
        typed.append(value.alias(name))
        if dtype != "string":
            rescued.append((name, F.when(src.isNotNull() & value.isNull(), src)))
    known = set(spec.names) | {"source_file", "file_time", "ingest_timestamp", *keep, others}
    for extra in [c for c in raw.columns if c not in known]:
        rescued.append((extra, F.col(extra).cast("string")))
    when = ingest_timestamp if ingest_timestamp is not None else F.current_timestamp()
    return raw.select(
        *typed,
        rescued_json(rescued, F.col(others) if others else None).alias("_rescued_data"),
        F.col("source_file"),
        when.alias("ingest_timestamp"),
        *[F.col(k) for k in keep],
    )
