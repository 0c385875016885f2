"""Database change entries: flattening, routing and parsing of the shop tables.

An entry carries the changed rows of one table as name/value images.  Rows are
exploded with their array position; images become maps for lookup.  Copies of
one entry (equal ``seq``) are not removed here: every consumer either keys its
output by ``(seq, row_index)`` or keeps one version per record id, and both
collapse copies in the same shuffle they need anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.common import compute_once
from shopstream.functions import (
    is_integer_text,
    is_plain_decimal,
    text_date,
    text_hour,
    utc_timestamp_from_text,
)

SHOP_DB = "shop_db"
ORDER_TABLE = "order_info"
DETAIL_TABLE = "order_detail"
USER_TABLE = "user_info"

# Topics of routed change messages.
ORDER_TOPIC = "order"
DETAIL_TOPIC = "order_detail"
USER_TOPIC = "user"

# Order columns, in table order; all text except total_amount and create_time.
ORDER_FIELDS = (
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
)
DETAIL_FIELDS = ("id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num")
USER_FIELDS = ("id", "login_name", "user_level", "birthday", "gender")

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def row_changes(entries: DataFrame, database: str = SHOP_DB) -> DataFrame:
    """Row-data entries of ``database``, one output row per changed row.

    Transaction markers and other databases are dropped before the explode.
    Output: ``seq, table_name, event_type, row_index, before, after, exec_ts, arrival_ts``.
    """
    kept = entries.where((F.col("entry_type") == "ROWDATA") & (F.col("database") == database))
    return kept.select(
        "seq", "table_name", "event_type", "exec_ts", "arrival_ts",
        F.posexplode("rows").alias("row_index", "row"),
    ).select("seq", "table_name", "event_type", F.col("row_index").cast("int").alias("row_index"),
             F.col("row.before").alias("before"), F.col("row.after").alias("after"), "exec_ts", "arrival_ts")


def after_image(after: Column | str = "after") -> Column:
    """The after image as a JSON object of strings (a null value as JSON null)."""
    after = F.col(after) if isinstance(after, str) else after
    return F.to_json(F.map_from_entries(after))


def route_changes(table_name: Column, event_type: Column, any_update_to_user: bool = False) -> Column:
    """Topic of a change: order and detail inserts, user inserts and updates; null drops it.

    With ``any_update_to_user`` an update on any table goes to the user topic,
    the precedence of a literal ``insert_user && ... || update`` test.
    """
    is_insert = event_type == "INSERT"
    is_update = event_type == "UPDATE"
    to_user = (table_name == USER_TABLE) & (is_insert | is_update)
    if any_update_to_user:
        to_user = ((table_name == USER_TABLE) & is_insert) | is_update
    return (F.when((table_name == ORDER_TABLE) & is_insert, F.lit(ORDER_TOPIC))
            .when((table_name == DETAIL_TABLE) & is_insert, F.lit(DETAIL_TOPIC))
            .when(to_user, F.lit(USER_TOPIC)))


def capture_changes(entries: DataFrame, any_update_to_user: bool = False) -> DataFrame:
    """One JSON message per routed changed row: ``seq, row_index, topic, message, arrival_ts``."""
    rows = row_changes(entries)
    topic = route_changes(F.col("table_name"), F.col("event_type"), any_update_to_user)
    routed = rows.select("seq", "row_index", topic.alias("topic"),
                         after_image("after").alias("message"), "arrival_ts")
    return routed.where(F.col("topic").isNotNull()).dropDuplicates(["seq", "row_index"])


def table_messages(entries: DataFrame, table: str, events=("INSERT",)) -> DataFrame:
    """Rows of one shop table with the given event types, the after image as a map ``m``."""
    rows = row_changes(entries).where((F.col("table_name") == table) & F.col("event_type").isin(*events))
    rows = rows.select("seq", "row_index", "arrival_ts", "table_name", "after")
    return compute_once(rows, F.map_from_entries("after"), "m").drop("after")


def topic_messages(published: DataFrame) -> DataFrame:
    """Messages read back from a topic (``seq, row_index, message, arrival_ts``), as
    :func:`table_messages` gives them."""
    rows = published.select("seq", "row_index", "arrival_ts", "message")
    return compute_once(rows, F.from_json("message", "map<string,string>"), "m").drop("message")


def _field(name: str) -> Column:
    return F.col("m")[name]


# ---------------------------------------------------------------- orders

def order_check(m_col: str = "m") -> Column:
    """Name of the first failing order column (total_amount, then create_time), or null."""
    amount, created = F.col(m_col)["total_amount"], F.col(m_col)["create_time"]
    amount_ok = is_plain_decimal(amount) & amount.try_cast("decimal(18,2)").isNotNull()
    time_ok = utc_timestamp_from_text(created).isNotNull()
    return (F.when(~amount_ok, F.lit("total_amount"))
            .when(~F.coalesce(time_ok, F.lit(False)), F.lit("create_time")))


def order_columns(names: tuple[str, ...] = ORDER_FIELDS) -> list[Column]:
    """Typed order columns from ``m``: text as is, amount decimal, time a UTC timestamp."""
    cols = []
    for name in names:
        if name == "total_amount":
            cols.append(_field(name).try_cast("decimal(18,2)").alias(name))
        elif name == "create_time":
            cols.append(utc_timestamp_from_text(_field(name)).alias(name))
        else:
            cols.append(_field(name).alias(name))
    return cols


def parse_orders(entries: DataFrame) -> DataFrame:
    """Order insert messages that parse, one row per ``(seq, row_index)``."""
    msgs = table_messages(entries, ORDER_TABLE).where(order_check().isNull())
    typed = msgs.select("seq", "row_index", *order_columns(), "arrival_ts")
    return typed.dropDuplicates(["seq", "row_index"])


def latest_per_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per ``id_col``: the version with the highest ``(seq, row_index)``.

    A max over a struct keeps partial aggregation, so a hot id is combined
    map-side instead of being gathered into one task.
    """
    others = [c for c in df.columns if c not in (id_col, "seq", "row_index")]
    best = df.groupBy(id_col).agg(F.max(F.struct("seq", "row_index", *others)).alias("v"))
    return best.select(id_col, *[F.col(f"v.{c}").alias(c) for c in ["seq", "row_index", *others]])


def orders(entries: DataFrame, *columns: str) -> DataFrame:
    """The order table before flags: one parsed order per id (latest version wins),
    with ``create_date`` and ``create_hour`` from ``create_time`` as written.

    Name the ``columns`` a query needs: versions are shuffled whole, and addresses and
    comments run to kilobytes.  Without names all columns are kept.
    """
    return newest_orders(table_messages(entries, ORDER_TABLE), *columns)


def newest_orders(messages: DataFrame, *columns: str) -> DataFrame:
    """:func:`orders` of order messages."""
    msgs = messages.where(order_check().isNull())
    typed = msgs.select("seq", "row_index", *order_columns(), "arrival_ts",
                        text_date(_field("create_time")).alias("create_date"),
                        text_hour(_field("create_time")).alias("create_hour"))
    return latest_per_id(typed.select("id", "seq", "row_index", *columns) if columns else typed)


# ---------------------------------------------------------------- order lines

def detail_check(m_col: str = "m") -> Column:
    """Name of the first failing detail column (order_price, then sku_num), or null."""
    price, num = F.col(m_col)["order_price"], F.col(m_col)["sku_num"]
    price_ok = is_plain_decimal(price) & price.try_cast("decimal(18,2)").isNotNull()
    num_ok = is_integer_text(num) & num.try_cast("int").isNotNull()
    return F.when(~price_ok, F.lit("order_price")).when(~num_ok, F.lit("sku_num"))


def detail_columns(names: tuple[str, ...] = DETAIL_FIELDS) -> list[Column]:
    """Typed order line columns from ``m``."""
    kinds = {"order_price": "decimal(18,2)", "sku_num": "int"}
    return [_field(c).try_cast(kinds.get(c, "string")).alias(c) for c in names]


def parse_order_details(entries: DataFrame) -> DataFrame:
    """Order line insert messages that parse, one row per ``(seq, row_index)``."""
    return typed_details(table_messages(entries, DETAIL_TABLE))


def typed_details(messages: DataFrame) -> DataFrame:
    """:func:`parse_order_details` of order line messages."""
    msgs = messages.where(detail_check().isNull())
    return msgs.select("seq", "row_index", *detail_columns(), "arrival_ts").dropDuplicates(["seq", "row_index"])


def order_details(entries: DataFrame) -> DataFrame:
    """One parsed order line per id, the latest version winning."""
    msgs = table_messages(entries, DETAIL_TABLE).where(detail_check().isNull())
    return latest_per_id(msgs.select("seq", "row_index", *detail_columns(), "arrival_ts"))


def shop_messages(entries: DataFrame, tables_events: dict[str, tuple[str, ...]]) -> DataFrame:
    """Rows of several shop tables in one pass: ``tables_events`` maps a table to its event types."""
    rows = row_changes(entries)
    cond = F.lit(False)
    for table, events in tables_events.items():
        cond = cond | ((F.col("table_name") == table) & F.col("event_type").isin(*events))
    rows = rows.where(cond).select("seq", "row_index", "arrival_ts", "table_name", "event_type", "after")
    return compute_once(rows, F.map_from_entries("after"), "m").drop("after")


def change_rejects(entries: DataFrame) -> DataFrame:
    """Order and order line inserts rejected by parsing, with the first failing column and its raw value."""
    msgs = shop_messages(entries, {ORDER_TABLE: ("INSERT",), DETAIL_TABLE: ("INSERT",)})
    column = F.when(F.col("table_name") == ORDER_TABLE, order_check()).otherwise(detail_check())
    bad = msgs.withColumn("column", column).where(F.col("column").isNotNull())
    return bad.select("seq", "row_index", "table_name", "column",
                      F.col("m")[F.col("column")].alias("raw_value")).dropDuplicates(["seq", "row_index"])


RECORD_FIELDS = tuple(dict.fromkeys((*ORDER_FIELDS, *DETAIL_FIELDS, *USER_FIELDS)))


def record_versions(entries: DataFrame, *fields: str) -> DataFrame:
    """Every usable version of orders, order lines and users, from one scan: ``kind`` (the table),
    ``m`` (``id`` and ``fields`` as text), ``arrival_ts, seq, row_index``."""
    msgs = shop_messages(entries, {ORDER_TABLE: ("INSERT",), DETAIL_TABLE: ("INSERT",),
                                   USER_TABLE: ("INSERT", "UPDATE")})
    table = F.col("table_name")
    valid = (((table == ORDER_TABLE) & order_check().isNull())
             | ((table == DETAIL_TABLE) & detail_check().isNull())
             | ((table == USER_TABLE) & _field("id").isNotNull()))
    kept = F.struct(*[_field(c).alias(c) for c in dict.fromkeys(("id", *fields))])
    return msgs.where(valid).select(table.alias("kind"), kept.alias("m"), "arrival_ts", "seq", "row_index")


def latest_records(versions: DataFrame, *fields: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(orders, details, users)`` of :func:`record_versions`, the newest version of each id.

    One aggregate reduces all three; each result then selects its table.  The selection
    reads a copy of the table name carried in the aggregate value, so it is not pushed below
    the aggregate and all three share a single scan and shuffle.  Each result has ``id``,
    ``arrival_ts`` and those of ``fields`` that its table has; no other field is shuffled.
    """
    # ``id`` is read back from the value rather than the grouping key, so join
    # filters on it stay above the shared aggregate.
    kept = F.struct(*[F.col("m")[c].alias(c) for c in dict.fromkeys(("id", *fields))])
    latest = versions.groupBy("kind", F.col("m")["id"].alias("id")).agg(
        F.max_by(F.struct("kind", kept.alias("m"), "arrival_ts"), F.struct("seq", "row_index")).alias("v")).select("v.*")

    def pick(name: str, columns, known: tuple[str, ...]) -> DataFrame:
        names = tuple(c for c in known if c == "id" or c in fields)
        return latest.where(F.col("kind") == name).select(*columns(names), "arrival_ts")

    return (pick(ORDER_TABLE, order_columns, ORDER_FIELDS), pick(DETAIL_TABLE, detail_columns, DETAIL_FIELDS),
            pick(USER_TABLE, user_columns, USER_FIELDS))


def shop_records(entries: DataFrame, *fields: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Orders, order lines and users of one scan of the change entries, the newest version of each id."""
    return latest_records(record_versions(entries, *fields), *fields)


# ---------------------------------------------------------------- users

def user_check() -> Column:
    """``id`` for a user message without one, else null."""
    return F.when(_field("id").isNull(), F.lit("id"))


def user_columns(names: tuple[str, ...] = USER_FIELDS) -> list[Column]:
    """Typed user columns from ``m``; a birthday that is not a valid date is null."""
    birthday = _field("birthday") if "birthday" in names else None
    return [(F.when(birthday.rlike(_DATE_TEXT), F.try_to_date(birthday, "yyyy-MM-dd")) if c == "birthday"
             else _field(c)).alias(c) for c in names]


def parse_user_versions(entries: DataFrame) -> DataFrame:
    """Every user insert and update as a typed version: ``seq, row_index, id, login_name,
    user_level, birthday, gender, arrival_ts``; a birthday that is not a valid date is null."""
    return typed_users(table_messages(entries, USER_TABLE, events=("INSERT", "UPDATE")))


def typed_users(messages: DataFrame) -> DataFrame:
    """:func:`parse_user_versions` of user messages."""
    return messages.select("seq", "row_index", *user_columns(), "arrival_ts").dropDuplicates(["seq", "row_index"])


def latest_users(versions: DataFrame) -> DataFrame:
    """The user dimension: per non-null id, the version with the highest ``(seq, row_index)``."""
    latest = latest_per_id(versions.where(F.col("id").isNotNull()).select(
        "id", "seq", "row_index", "login_name", "user_level", "birthday", "gender"))
    return latest.select("id", "login_name", "user_level", "birthday", "gender",
                         F.col("seq").alias("version_seq"))
