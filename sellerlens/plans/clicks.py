"""Click ingest: parse, label and load the tracked actions the setup reports use.

Three rule sets pick clicks out of the raw log: show creation (``event``),
the listing studio (``listing``) and navigation (``nav``). A daily load keeps
one site and one session day, parses the payload once, labels each kept row,
recovers the acting user from its session and replaces that day's partition
of the target table. Exact repeated input rows stay repeated; reports count
distinct actions by (session_dt, device_id, session_id, seq).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens import config as C
from sellerlens.functions.payload import PAYLOAD_FIELDS, extract_fields
from sellerlens.functions.ratios import distinct_actions, pct
from sellerlens.operators.joins import resolve_user
from sellerlens.plans.common import context
from sellerlens.session import storage_root
from sellerlens.sources.sinks import reload_day

ACTION_KEY = ("session_dt", "device_id", "session_id", "seq")

RAW_COLUMNS = ("event_ts", "session_dt", "device_id", "session_id", "seq", "site_id", "page_id")
PARSED_COLUMNS = ("calling_page_id", "user_id", "event_family", "event_action", "sid", "module_id",
                  "onboarding_flow", "tags", "error_code", "show_id")

# Output columns of each click table, in order.
EVENT_COLUMNS = RAW_COLUMNS + PARSED_COLUMNS + ("payload", "event_type", "dt")
LISTING_COLUMNS = RAW_COLUMNS + PARSED_COLUMNS + ("filter_name", "payload", "event_type", "dt")
NAV_COLUMNS = RAW_COLUMNS + ("calling_page_id", "user_id", "sid", "module_id", "event_type", "dt")
TABLE_COLUMNS = {"event": EVENT_COLUMNS, "listing": LISTING_COLUMNS, "nav": NAV_COLUMNS}
# Columns a table carries as NULL on every row.
NULL_COLUMNS = {"listing": ("onboarding_flow", "tags", "error_code", "show_id")}
# The payload fields that decide whether a click is tracked.
LABEL_FIELDS = ("event_action", "sid")
UNION_COLUMNS = ("source",) + LISTING_COLUMNS
# Text that the payload of every click under a rule set contains, as part of its ``sid``.
PAYLOAD_TEXTS = {"event": tuple(C.EVENT_CLICK_LABELS), "listing": (C.LISTING_PREFIX,),
                 "nav": (C.SHOWS_PAGE_VIEW_SID, C.STUDIO_ENTER_SID, C.NAV_MENU_PREFIX)}


def _label(kind: str) -> Column:
    """Event type of a parsed click under one rule set, NULL when the rule set skips it."""
    sid, act = F.col("sid"), F.col("event_action")
    if kind == "event":
        expr = None
        for s, label in C.EVENT_CLICK_LABELS.items():
            cond = (act == "CLICK") & (sid == s)
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        return expr
    if kind == "listing":
        keep = sid.startswith(C.LISTING_PREFIX) & (
            (act == "CLICK") | ((sid == C.LISTING_MODULE_VIEW) & (act == "VIEW")))
        return F.when(keep, sid)
    if kind == "nav":
        return (F.when((sid == C.SHOWS_PAGE_VIEW_SID) & (act == "VIEW"), C.SHOWS_PAGE_IMPRESSION)
                .when((sid == C.STUDIO_ENTER_SID) & (act == "CLICK"), C.STUDIO_ENTRY)
                .when(sid.startswith(C.NAV_MENU_PREFIX) & (act == "CLICK"), sid))
    raise ValueError(kind)


def _source() -> Column:
    """Which rule set a parsed click belongs to (the sid families do not overlap)."""
    return (F.when(_label("event").isNotNull(), "event")
            .when(_label("listing").isNotNull(), "listing")
            .when(_label("nav").isNotNull(), "nav"))


def _may_label(kind: str | None) -> Column:
    """Whether a raw click can have a label at all: a plain text search that spares most other clicks the parsing."""
    texts = [t for k in (TABLE_COLUMNS if kind is None else (kind,)) for t in PAYLOAD_TEXTS[k]]
    return reduce(or_, [F.col("payload").contains(t) for t in texts])


def scope(clickstream: DataFrame, site_id: int = 0, day: date | None = None,
          days: tuple[date, date] | None = None) -> DataFrame:
    """Raw clicks of one site and one session day (or an inclusive day range).

    Plain column predicates, so they reach the Parquet scan.
    """
    out = clickstream.where(F.col("site_id") == site_id)
    if day is not None:
        out = out.where(F.col("session_dt") == F.lit(day))
    if days is not None:
        out = out.where(F.col("session_dt").between(F.lit(days[0]), F.lit(days[1])))
    return out


def _finish(df: DataFrame, sessions: DataFrame, kind: str | None) -> DataFrame:
    out = resolve_user(df, sessions).withColumn("dt", F.col("session_dt"))
    if kind is None:
        cols = [F.col("source")]
        for c in LISTING_COLUMNS:
            carriers = [k for k, cs in TABLE_COLUMNS.items() if c in cs and c not in NULL_COLUMNS.get(k, ())]
            cols.append(F.when(F.col("source").isin(*carriers), F.col(c)).alias(c))
        return out.select(*cols)
    nulls = NULL_COLUMNS.get(kind, ())
    return out.select(*[F.lit(None).cast(out.schema[c].dataType).alias(c) if c in nulls else F.col(c)
                        for c in TABLE_COLUMNS[kind]])


def label_clicks(clickstream: DataFrame, sessions: DataFrame, kind: str | None,
                 site_id: int = 0, day: date | None = None,
                 days: tuple[date, date] | None = None) -> DataFrame:
    """Parsed, labelled clicks with the acting user recovered.

    ``kind`` is ``event``, ``listing`` or ``nav``; ``None`` gives all three in
    one pass, tagged by ``source``. Only the fields that the rules test are parsed
    on every row; the others, and the session join, only see kept clicks.
    """
    raw = scope(clickstream, site_id, day, days).where(_may_label(kind))
    parsed = extract_fields(raw, fields=[f for f in PAYLOAD_FIELDS if f[0] in LABEL_FIELDS], to_filter=True)
    if kind is None:
        labelled = parsed.withColumn("source", _source())
        labelled = labelled.where(F.col("source").isNotNull()).withColumn(
            "event_type",
            F.when(F.col("source") == "event", _label("event"))
            .when(F.col("source") == "listing", _label("listing"))
            .otherwise(_label("nav")))
    else:
        labelled = parsed.withColumn("event_type", _label(kind)).where(F.col("event_type").isNotNull())
    labelled = extract_fields(labelled, fields=[f for f in PAYLOAD_FIELDS if f[0] not in LABEL_FIELDS])
    return _finish(labelled, scope(sessions, site_id, day, days), kind)


def tracked_actions(clickstream: DataFrame, site_id: int = 0) -> DataFrame:
    """The key, time and ``event_type`` of every action that one of the three rule sets keeps, repeated rows once."""
    parsed = extract_fields(scope(clickstream, site_id).where(_may_label(None)), fields=[f for f in PAYLOAD_FIELDS if f[0] in LABEL_FIELDS], to_filter=True)
    kept = parsed.withColumn("event_type", F.coalesce(*map(_label, TABLE_COLUMNS))).where(F.col("event_type").isNotNull())
    return kept.select(*ACTION_KEY, "event_ts", "event_type").dropDuplicates(list(ACTION_KEY))


def click_paths(actions: DataFrame) -> DataFrame:
    """How often each action is followed by each other one within a session.

    ``(start)`` leads to a session's first action and its last leads to ``(exit)``.
    Moves are counted per session first, so distinct sessions are a plain count.
    """
    session = list(ACTION_KEY[:3])
    order = Window.partitionBy(*session).orderBy("event_ts", "seq")
    stepped = actions.select(*session, "event_type", F.coalesce(F.lag("event_type").over(order), F.lit("(start)")).alias("before"),
                             F.lead("event_type").over(order).isNull().alias("last"))
    moves = F.array(F.struct(F.col("before").alias("from_action"), F.col("event_type").alias("to_action")),
                    F.when(F.col("last"), F.struct(F.col("event_type").alias("from_action"), F.lit("(exit)").alias("to_action"))))
    taken = stepped.select(*session, F.explode(F.array_compact(moves)).alias("move")).select(*session, "move.*")
    per_session = taken.groupBy(*session, "from_action", "to_action").count()
    found = per_session.groupBy("from_action", "to_action").agg(F.sum("count").alias("moves"), F.count("*").alias("sessions"))
    return found.withColumn("share_pct", pct("moves", F.sum("moves").over(Window.partitionBy("from_action"))))


def payload_fields(clickstream: DataFrame) -> DataFrame:
    """Every click payload parsed into typed columns (repeated rows stay)."""
    return extract_fields(clickstream).select(
        "session_id", "seq", "calling_page_id", "event_family", "event_action", "sid", "module_id",
        "onboarding_flow", "tags", "error_code", "show_id", "filter_name")


def click_profile(event_clicks: DataFrame) -> DataFrame:
    """Rows, devices and distinct actions per label, page, calling page, action id,
    module and onboarding flow (NULL is its own group)."""
    keys = ["event_type", "page_id", "calling_page_id", "sid", "module_id", "onboarding_flow"]
    return event_clicks.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.count_distinct("device_id").alias("n_devices"),
        distinct_actions(*ACTION_KEY).alias("n_actions"))


def daily_action_counts(all_clicks: DataFrame) -> DataFrame:
    """Per day, source and label: rows, distinct actions, devices and sellers."""
    return all_clicks.groupBy("dt", "source", "event_type").agg(
        F.count("*").alias("rows"), distinct_actions(*ACTION_KEY).alias("actions"),
        F.count_distinct("device_id").alias("devices"), F.count_distinct("user_id").alias("sellers"))


# Job forms --------------------------------------------------------------------

def ingest_job(spark: SparkSession, tables_dir: str, kind: str, as_of: date | None = None,
               target: str | None = None) -> DataFrame:
    """Daily load: replace partition ``dt = as_of - 2`` of a click table.

    Rerunning for the same day gives the same table; other days are kept.
    Returns the loaded day read back.
    """
    t, cfg = context(spark, tables_dir, as_of)
    day = cfg.load_day
    rows = label_clicks(t.clickstream, t.sessions, kind, cfg.site_id, day=day)
    target = target or f"{storage_root(spark)}/ingest_{kind}_clicks"
    return reload_day(rows, target, day).select(*TABLE_COLUMNS[kind])


def ingest_event_clicks_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                            target: str | None = None) -> DataFrame:
    """Daily load of show-creation clicks."""
    return ingest_job(spark, tables_dir, "event", as_of, target)


def ingest_listing_clicks_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                              target: str | None = None) -> DataFrame:
    """Daily load of listing-studio clicks and the module impression."""
    return ingest_job(spark, tables_dir, "listing", as_of, target)


def ingest_nav_clicks_job(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                          target: str | None = None) -> DataFrame:
    """Daily load of navigation clicks."""
    return ingest_job(spark, tables_dir, "nav", as_of, target)


def all_days(spark: SparkSession, tables_dir: str, kind: str | None, site_id: int = 0) -> DataFrame:
    """A click table as it stands after the daily load has run for every session day."""
    from sellerlens.sources.tables import TableSet
    t = TableSet(spark, tables_dir)
    return label_clicks(t.clickstream, t.sessions, kind, site_id)


def click_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the show-creation clicks over every loaded day."""
    return click_profile(all_days(spark, tables_dir, "event"))


def payload_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click payload parsed into typed columns."""
    from sellerlens.sources.tables import TableSet
    return payload_fields(TableSet(spark, tables_dir).clickstream)


def click_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where sellers go next, over all tracked actions."""
    from sellerlens.sources.tables import TableSet
    return click_paths(tracked_actions(TableSet(spark, tables_dir).clickstream))


def daily_action_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and label, distinct actions and devices over all three click tables."""
    return daily_action_counts(all_days(spark, tables_dir, None))


def select_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    return df.where(F.col("event_type").isin(*labels))
