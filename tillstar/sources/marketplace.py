"""Ingestion of the marketplace change feed.

Each message contains a full invoice line. Messages can be redelivered and corrections can arrive
before their originals, so the current version is determined only by revision, then event id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct

from tillstar.operators.joins import fits_broadcast
from tillstar.operators.latest import keep_last, keep_last_range_partitioned
from tillstar.registry import query
from tillstar.sources.batches import MARKETPLACE_CUTS, split_by_arrival
from tillstar.sources.tables import SCHEMAS, validate_schema, read_table
from tillstar.storage.store import Store, Table
from tillstar.storage.workspace import materialize, new_folder

CURRENT_LINES = Table(
    "marketplace_current",
    {
        name: dtype
        for name, dtype in SCHEMAS["marketplace_lines"].items()
        if name != "received_at"
    },
    key=("invoice_no", "line_no"),
    clustered=True,
    upserted=True,
)

# Ordering columns for deduplication: the message that sorts highest is a line's current version.
_PRECEDENCE = ("revision", "event_id")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each invoice line, by revision and then event id."""
    return keep_last(_validate_messages(feed), CURRENT_LINES.key, _PRECEDENCE)


def messages_to_raw(messages: DataFrame) -> DataFrame:
    """Map messages to the raw schema, plus category, region, line number and revision.

    The event id is used as the row id.
    """
    return messages.selectExpr(
        "event_id AS row_id",
        "invoice_no AS invoiceno",
        "stock_code AS stockcode",
        "description",
        "quantity",
        "invoice_date AS invoicedate",
        "double(unit_price) AS unitprice",
        "customer_id AS customerid",
        "country",
        "category",
        "ship_region",
        "line_no AS feed_line_no",
        "revision AS feed_revision",
    )


def stage_messages(store: Store, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of messages into the current lines table without committing.

    Incoming and stored rows are compared only by key, revision and event id, and only changed
    lines are written. Returns the accepted messages and the stored messages they replaced; both
    are empty for a replayed batch.
    """
    key = list(CURRENT_LINES.key)
    incoming = materialize(
        keep_last_range_partitioned(_validate_messages(feed), key, _PRECEDENCE)
    )
    accepted = incoming
    replaced = incoming.limit(0)
    is_range_partitioned = True
    if store.folders(CURRENT_LINES):
        matched = _compare_with_stored(store, incoming)
        newer, stale = (
            matched.filter(cond).select(key) for cond in ("is_newer", "NOT is_newer")
        )
        if not newer.isEmpty():
            replaced = materialize(store.read_matching(CURRENT_LINES, newer))
        stale_count = stale.count()
        if stale_count == incoming.count():
            accepted = incoming.limit(0)
        elif stale_count:
            is_range_partitioned = fits_broadcast(stale)
            stale = broadcast(stale) if is_range_partitioned else stale.hint("merge")
            accepted = materialize(incoming.join(stale, key, "left_anti"))
    if not accepted.isEmpty():
        store.append(CURRENT_LINES, accepted, is_range_partitioned)
        store.compact(CURRENT_LINES)
    return accepted, replaced


def _compare_with_stored(store: Store, incoming: DataFrame) -> DataFrame:
    """Return the incoming keys that are already stored, flagging newer messages as ``is_newer``."""
    key = list(CURRENT_LINES.key)
    stored = store.read_matching(
        CURRENT_LINES, incoming.select(key), only=[*key, *_PRECEDENCE]
    )
    new, old = (
        df.select(*key, struct(*_PRECEDENCE).alias(name))
        for df, name in ((incoming, "new"), (stored, "old"))
    )
    return materialize(new.join(old, key).selectExpr(*key, "new > old AS is_newer"))


def _validate_messages(feed: DataFrame) -> DataFrame:
    validated = validate_schema(feed, CURRENT_LINES.columns, "marketplace feed")
    return validated.select(*CURRENT_LINES.columns)


@query
def upsert_marketplace_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the change feed, batch by batch, into a stored table of current invoice lines."""
    store = Store(spark, target or new_folder(spark, "marketplace"))
    feed = read_table(spark, data_dir, "marketplace_lines")
    for batch in split_by_arrival(feed, "received_at", MARKETPLACE_CUTS):
        stage_messages(store, batch)
        store.commit()
    id_cols = [*CURRENT_LINES.key, "revision", "event_id"]
    return store.read(CURRENT_LINES).select(
        *dict.fromkeys([*id_cols, *CURRENT_LINES.columns])
    )
