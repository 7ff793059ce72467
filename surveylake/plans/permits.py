"""Film-permit jobs: the permit feed, value audits, and the permit table's change history
with staged change sets (write, audit, publish)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators import history as Hs
from surveylake.operators import sessions
from surveylake.plans import sql as Q
from surveylake.session import new_run_dir, read_table, use_utc
from surveylake.sources.files import read_parquet, write_parquet

# The five boroughs a permit may name, exactly as written.
BOROUGHS = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island")
AS_OF = "2023-09-30 00:00:00"  # point in time read back and rolled back to
EXPIRE_BEFORE = "2023-09-01 00:00:00"
KEEP_LAST = 5
SHARED_BRANCH = "staging"
STALE_DAYS = 7
OUTER_BOROUGHS = ("Queens", "Brooklyn", "Bronx", "Staten Island")
OLD_BEFORE = "2023-07-01"  # permits starting before this are in the old snapshot
NEW_FROM = "2023-04-01"  # permits starting from this are in the new snapshot
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
PERMIT_FIELDS = (
    "eventid", "eventtype", "startdatetime", "enddatetime", "enteredon", "eventagency", "parkingheld", "borough",
    "communityboard_s", "policeprecinct_s", "category", "subcategoryname", "country", "zipcode_s",
)


def _log(spark, sf_dir) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, "permit_changes")


def _permits(spark, sf_dir) -> DataFrame:
    return read_table(spark, sf_dir, "film_permits")


# ---------------------------------------------------------------- feed and audits


def load_feed(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a JSON permit feed with every field as a string, exactly as delivered."""
    return spark.read.option("multiLine", multi_line).option("primitivesAsString", True).json(path)


def load_permit_table(spark: SparkSession, feed_path: str, table_path: str) -> DataFrame:
    """Load the feed into the permit table (a rerun replaces it) and read the table back."""
    feed = load_feed(spark, feed_path)
    cols = [F.col(c).cast("string").alias(c) if c in feed.columns else F.lit(None).cast("string").alias(c) for c in PERMIT_FIELDS]
    schema = write_parquet(feed.select(*cols), table_path)
    return read_parquet(spark, table_path, schema)


def group_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _permits(spark, sf_dir).groupBy("borough").agg(F.count(F.lit(1)).alias("n"))


def value_set_audit(df: DataFrame, column: str, expected) -> DataFrame:
    """Every value observed or expected, with status 'ok', 'unexpected' or 'missing'."""
    spark = df.sparkSession
    observed = df.select(F.col(column).alias("value")).distinct().withColumn("_obs", F.lit(True))
    wanted = spark.createDataFrame([(v,) for v in expected], "value string").withColumn("_exp", F.lit(True))
    both = observed.join(wanted, observed["value"].eqNullSafe(wanted["value"]), "full")
    value = F.coalesce(observed["value"], wanted["value"])
    status = (
        F.when(F.col("_obs") & F.col("_exp"), F.lit("ok"))
        .when(F.col("_obs"), F.lit("unexpected"))
        .otherwise(F.lit("missing"))
    )
    return both.select(value.alias("value"), status.alias("status"))


def audit_value_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    return value_set_audit(_permits(spark, sf_dir), "borough", BOROUGHS)


def audit_passes(result: DataFrame) -> bool:
    return result.where(F.col("status") != "ok").limit(1).count() == 0


# ---------------------------------------------------------------- snapshots and versions


def append_version(changes: DataFrame, path: str, after: int) -> DataFrame:
    """Append ``changes`` to the history at ``path`` as the version that follows ``after``; returns that version."""
    versions = changes.select(F.lit(after + 1).alias("_version"), F.current_timestamp().alias("_committed_at"), "*")
    versions.write.mode("append").parquet(path)
    return changes.sparkSession.read.schema(versions.schema).parquet(path).where(F.col("_version") == after + 1)


def latest_version(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).agg(F.max("_version")).first()[0] or 0


def record_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare an old and a new snapshot of the permits by key and append the differences to the
    history that the old snapshot began."""
    permits = _permits(spark, sf_dir).distinct()
    old = permits.where(F.col("startdatetime") < OLD_BEFORE)
    new = permits.where(F.col("startdatetime") >= NEW_FROM).withColumn("borough", F.trim("borough"))
    spec = Hs.LogSpec(key="eventid", payload=tuple(c for c in PERMIT_FIELDS if c != "eventid"))
    path = new_run_dir(spark, "record_version") + "/versions"
    append_version(old.select(F.lit("insert").alias("op"), spec.key, *spec.payload), path, after=0)
    written = append_version(Hs.diff(old, new, spec), path, latest_version(spark, path))
    return written.select("op", *PERMIT_FIELDS)


def read_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Hs.state_at(_log(spark, sf_dir), AS_OF)


def version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Hs.history(_log(spark, sf_dir))


def list_staged(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Hs.staged(_log(spark, sf_dir))


def rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the state at AS_OF as a new main commit; return that commit's changes."""
    log = Hs.ChangeLog(spark, _log(spark, sf_dir), new_run_dir(spark, "rollback"))
    current = Hs.state_at(log.frame())
    target = Hs.state_at(log.frame(), AS_OF)
    changes = Hs.diff(current, target, Hs.PERMITS)
    changes = changes.select(
        "eventid", "op", *[F.when(F.col("op") == "delete", F.lit(None)).otherwise(F.col(c)).alias(c) for c in Hs.PERMITS.payload]
    )
    sid = log.commit(changes, operation="overwrite")
    committed = log.frame().where(F.col("snapshot_id") == sid)
    return committed.select("eventid", "op", *Hs.PERMITS.payload)


def first_staged(log: DataFrame) -> int:
    """Snapshot id of the earliest staged change set."""
    row = Hs.staged(log).orderBy("committed_at", "snapshot_id").select("snapshot_id").limit(1).collect()
    if not row:
        raise LookupError("no staged change set")
    return row[0]["snapshot_id"]


def stage_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the changes of the earliest pending set anew, on its base and under its id, and
    return the permit table as they would leave it; main is untouched."""
    log = Hs.ChangeLog(spark, _log(spark, sf_dir), new_run_dir(spark, "stage_changes"))
    pending = Hs.clean(log.frame()).where((F.col("snapshot_id") == first_staged(log.frame())) & (F.col("branch") != Hs.MAIN))
    first = pending.agg(F.min("branch").alias("branch"), F.min("wap_id").alias("wap_id"), F.max("base_snapshot_id").alias("base")).first()
    staged = log.commit(pending, branch=first["branch"], wap_id=first["wap_id"], base_snapshot_id=first["base"])
    return Hs.staged_view(log.frame(), staged)


def audit_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit every staged change set; publish those that pass as new main commits."""
    log = Hs.ChangeLog(spark, _log(spark, sf_dir), new_run_dir(spark, "audit_publish"))
    result = Hs.audit(log.frame(), "borough", BOROUGHS).orderBy("committed_at", "snapshot_id").collect()
    log.publish(*[r["snapshot_id"] for r in result if r["published"]])
    rows = [(r["wap_id"], r["values_ok"], r["conflicts"], r["published"]) for r in result]
    return spark.createDataFrame(rows, "wap_id string, values_ok boolean, conflicts bigint, published boolean")


def discard_staged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop every change set staged on the shared branch; write the remaining log; list what stays pending."""
    log = Hs.clean(_log(spark, sf_dir))
    kept = log.where((F.col("branch") == Hs.MAIN) | (F.col("branch") != SHARED_BRANCH))
    path = new_run_dir(spark, "discard_staged") + "/log"
    schema = write_parquet(kept, path)
    remaining = read_parquet(spark, path, schema)
    return Hs.commits(remaining).where(F.col("branch") != Hs.MAIN).select("wap_id", "rows")


def publish_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every table's change sets staged under one branch name, only if all of them pass.

    The tables here are the permit change log; the same call takes any number
    of logs keyed by table name.
    """
    logs = {"permits": Hs.ChangeLog(spark, _log(spark, sf_dir), new_run_dir(spark, "publish_tables"))}
    return publish_all(spark, logs, SHARED_BRANCH, "borough", BOROUGHS)


def publish_all(spark: SparkSession, logs: dict, branch: str, column: str, allowed) -> DataFrame:
    results = []
    for name, log in logs.items():
        audited = Hs.audit(log.frame(), column, allowed).where(F.col("branch") == branch)
        for r in audited.orderBy("committed_at", "snapshot_id").collect():
            results.append((name, r["wap_id"], r["values_ok"], r["conflicts"], r["published"], r["snapshot_id"]))
    all_pass = bool(results) and all(r[4] for r in results)
    if all_pass:
        for name, log in logs.items():
            log.publish(*[r[-1] for r in results if r[0] == name])
    rows = [(n, w, v, c, all_pass) for n, w, v, c, _, _ in results]
    return spark.createDataFrame(rows, "table string, wap_id string, values_ok boolean, conflicts bigint, published boolean")


def expire_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the log with old versions folded into one baseline; report the remaining commits."""
    log = _log(spark, sf_dir)
    path = new_run_dir(spark, "expire_history") + "/log"
    schema = write_parquet(Hs.expire(log, EXPIRE_BEFORE, KEEP_LAST), path)
    return Hs.commits(read_parquet(spark, path, schema)).select("snapshot_id", "branch", "committed_at", "rows")


def feed_rows(permits: DataFrame) -> DataFrame:
    """The permit feed as change payloads: times parsed as UTC timestamps."""
    return permits.distinct().select(
        "eventid", "eventtype", "borough", "category",
        F.to_timestamp("startdatetime", FEED_TIME_FORMAT).alias("startdatetime"),
        F.to_timestamp("enddatetime", FEED_TIME_FORMAT).alias("enddatetime"),
        "parkingheld",
    )


def merge_feed(log: Hs.ChangeLog, feed: DataFrame) -> int:
    """Upsert the feed into the published table: new keys are inserted, changed keys updated,
    nothing deleted.  Only real differences are committed, so a second merge adds nothing."""
    payload = F.struct(*Hs.PERMITS.payload)
    known = Hs.state_at(log.frame()).select("eventid", payload.alias("known"))
    op = F.when(F.col("known").isNull(), "insert").otherwise("update")
    changes = feed.join(known, "eventid", "left").where(~payload.eqNullSafe(F.col("known"))).withColumn("op", op)
    snapshot_id = log.commit(changes, operation="overwrite")
    return 0 if log.frame().where(F.col("snapshot_id") == snapshot_id).isEmpty() else snapshot_id


def permits_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    log = Hs.ChangeLog(spark, _log(spark, sf_dir), new_run_dir(spark, "permits_upsert"))
    feed = feed_rows(_permits(spark, sf_dir))
    merge_feed(log, feed)
    merge_feed(log, feed)  # a rerun finds nothing to change
    return Hs.state_at(log.frame())


def permit_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every published version of every permit, with the period in which it was valid."""
    return Hs.timeline(_log(spark, sf_dir))


def stale_staged_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change sets that have waited for more than a week, and whether they could be published."""
    return Hs.stale(_log(spark, sf_dir), "borough", BOROUGHS, STALE_DAYS)


def write_audit_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sessions delete permits; only the one that leaves exactly the outer boroughs is published.

    Returns rows per session and borough: before it, in its staged version, and published after it.
    """
    table = sessions.SessionTable(spark, new_run_dir(spark, "write_audit_publish"), _permits(spark, sf_dir))
    deletes = {
        "drop_manhattan": F.col("borough") == "Manhattan",
        "drop_unexpected": ~F.coalesce(F.col("borough").isin(*OUTER_BOROUGHS), F.lit(False)),
    }
    counts = []
    for session, rows_to_delete in deletes.items():
        before, staged, passed = sessions.delete_audit_publish(
            table, session, rows_to_delete, lambda rows: audit_passes(value_set_audit(rows, "borough", OUTER_BOROUGHS))
        )
        versions = {"before": before, "staged": staged, "after": table.published()}
        rows = [table.read(version).select("borough", F.lit(name).alias("version")) for name, version in versions.items()]
        counts.append(
            rows[0].union(rows[1]).union(rows[2]).groupBy("borough")
            .agg(*[F.count_if(F.col("version") == name).alias(name) for name in versions])
            .select(F.lit(session).alias("session"), "*", F.lit(passed).alias("passed"))
        )
    return counts[0].union(counts[1])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PAYLOAD = Hs.PERMITS.payload
_STATE_ORDER = "committed_at DESC, snapshot_id DESC, seq DESC, op DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in _PAYLOAD)
_ANY_DIFF = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _PAYLOAD)


def _state_sql(changes: str) -> str:
    """State folded from a change query that has a ``seq`` column (0 for main changes)."""
    return f"""
SELECT eventid, {', '.join(_PAYLOAD)} FROM (
  SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY {_STATE_ORDER}) AS rn,
         bool_or(op = 'insert') OVER (PARTITION BY eventid) AS inserted
  FROM ({changes}) c) r
WHERE rn = 1 AND inserted AND op IN ('insert', 'update')
"""


def _main_until(until: str = None) -> str:
    when = f" AND committed_at <= TIMESTAMPTZ '{until}+00'" if until else ""
    return f"SELECT *, 0 AS seq FROM (SELECT DISTINCT * FROM permit_changes) d WHERE branch = 'main'{when}"


_COMMITS = """
SELECT snapshot_id, min(committed_at) AS committed_at, min(branch) AS branch, min(wap_id) AS wap_id,
       max(base_snapshot_id) AS base_snapshot_id, min(operation) AS operation,
       count_if(op = 'insert')::BIGINT AS inserts, count_if(op = 'update')::BIGINT AS updates,
       count_if(op = 'delete')::BIGINT AS deletes, count(*)::BIGINT AS rows
FROM (SELECT DISTINCT * FROM permit_changes) d GROUP BY snapshot_id
"""

GROUP_COUNT_SQL = "SELECT borough, count(*)::BIGINT AS n FROM film_permits GROUP BY borough"

AUDIT_VALUE_SET_SQL = f"""
WITH o AS (SELECT DISTINCT borough AS value FROM film_permits),
e AS (SELECT unnest({list(BOROUGHS)}::VARCHAR[]) AS value)
SELECT COALESCE(o.value, e.value) AS value,
       CASE WHEN o.value IS NOT NULL AND e.value IS NOT NULL THEN 'ok'
            WHEN e.value IS NULL THEN 'unexpected' ELSE 'missing' END AS status
FROM o FULL JOIN e ON o.value IS NOT DISTINCT FROM e.value
"""

_VERSION_FIELDS = [c for c in PERMIT_FIELDS if c != "eventid"]
RECORD_VERSION_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM film_permits),
a AS (SELECT * FROM p WHERE startdatetime < '{OLD_BEFORE}'),
b AS (SELECT * REPLACE (trim(borough) AS borough) FROM p WHERE startdatetime >= '{NEW_FROM}')
SELECT CASE WHEN a.eventid IS NULL THEN 'insert' WHEN b.eventid IS NULL THEN 'delete' ELSE 'update' END AS op,
       COALESCE(b.eventid, a.eventid) AS eventid,
       {', '.join(f'CASE WHEN b.eventid IS NULL THEN a.{c} ELSE b.{c} END AS {c}' for c in _VERSION_FIELDS)}
FROM a FULL JOIN b ON a.eventid = b.eventid
WHERE a.eventid IS NULL OR b.eventid IS NULL OR {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in _VERSION_FIELDS)}
"""

READ_AS_OF_SQL = _state_sql(_main_until(AS_OF))

VERSION_HISTORY_SQL = f"""
SELECT snapshot_id, committed_at, branch, wap_id, operation,
       CASE WHEN branch = 'main'
            THEN lag(snapshot_id) OVER (PARTITION BY branch = 'main' ORDER BY committed_at, snapshot_id)
            ELSE base_snapshot_id END AS parent_id,
       inserts, updates, deletes
FROM ({_COMMITS}) c
"""

LIST_STAGED_SQL = f"""
SELECT wap_id, branch, snapshot_id, base_snapshot_id, committed_at, inserts, updates, deletes
FROM ({_COMMITS}) c WHERE branch <> 'main'
"""

ROLLBACK_SQL = f"""
WITH a AS ({_state_sql(_main_until())}), b AS ({_state_sql(_main_until(AS_OF))})
SELECT COALESCE(b.eventid, a.eventid) AS eventid,
       CASE WHEN a.eventid IS NULL THEN 'insert' WHEN b.eventid IS NULL THEN 'delete' ELSE 'update' END AS op,
       {', '.join(f'b.{c}' for c in _PAYLOAD)}
FROM a FULL JOIN b ON a.eventid = b.eventid
WHERE a.eventid IS NULL OR b.eventid IS NULL OR {_ANY_DIFF}
"""

_CHANGE_COLUMNS = ("snapshot_id", "committed_at", "branch", "wap_id", "base_snapshot_id", "operation", "eventid", "op") + _PAYLOAD

STAGE_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM permit_changes),
s AS (SELECT snapshot_id, base_snapshot_id FROM ({_COMMITS}) c WHERE branch <> 'main'
      ORDER BY committed_at, snapshot_id LIMIT 1),
b AS (SELECT DISTINCT committed_at AS bt, snapshot_id AS bs FROM ({_COMMITS}) c
      WHERE branch = 'main' AND snapshot_id = (SELECT base_snapshot_id FROM s))
{_state_sql(f'''
  SELECT d.*, 0 AS seq FROM d, b
  WHERE d.branch = 'main' AND (d.committed_at < b.bt OR (d.committed_at = b.bt AND d.snapshot_id <= b.bs))
  UNION ALL
  SELECT {', '.join('b.bs' if c == 'snapshot_id' else 'b.bt' if c == 'committed_at' else 'd.' + c for c in _CHANGE_COLUMNS)}, 1
  FROM d, b WHERE d.branch <> 'main' AND d.snapshot_id = (SELECT snapshot_id FROM s)''')}
"""

AUDIT_PUBLISH_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM permit_changes),
c AS ({_COMMITS}),
w AS (SELECT s.snapshot_id AS sid, s.wap_id, s.committed_at AS ct, s.base_snapshot_id AS bs, m.committed_at AS bt
      FROM c s LEFT JOIN c m ON m.snapshot_id = s.base_snapshot_id AND m.branch = 'main'
      WHERE s.branch <> 'main'),
vals AS (SELECT snapshot_id AS sid, bool_and(CASE WHEN op IN ('insert', 'update')
                                      THEN borough IS NOT NULL AND borough IN {Q.in_list(BOROUGHS)} END) AS ok
         FROM d WHERE branch <> 'main' GROUP BY snapshot_id),
touched AS (SELECT DISTINCT w.sid, d.eventid FROM d JOIN c m ON d.snapshot_id = m.snapshot_id AND m.branch = 'main'
            JOIN w ON (w.bt IS NULL OR m.committed_at > w.bt OR (m.committed_at = w.bt AND m.snapshot_id > w.bs))
                  AND m.committed_at <= w.ct
            WHERE d.branch = 'main'),
own AS (SELECT DISTINCT snapshot_id AS sid, eventid FROM d WHERE branch <> 'main'),
conf AS (SELECT own.sid, count(*) AS n FROM own JOIN touched ON own.sid = touched.sid AND own.eventid = touched.eventid
         GROUP BY own.sid)
SELECT w.wap_id, COALESCE(vals.ok, TRUE) AS values_ok, COALESCE(conf.n, 0)::BIGINT AS conflicts,
       COALESCE(vals.ok, TRUE) AND COALESCE(conf.n, 0) = 0 AS published
FROM w LEFT JOIN vals ON vals.sid = w.sid LEFT JOIN conf ON conf.sid = w.sid
"""

DISCARD_STAGED_SQL = f"""
SELECT wap_id, rows FROM ({_COMMITS}) c WHERE branch <> 'main' AND branch <> '{SHARED_BRANCH}'
"""

EXPIRE_HISTORY_SQL = f"""
WITH c AS ({_COMMITS}),
rk AS (SELECT *, row_number() OVER (ORDER BY committed_at DESC, snapshot_id DESC) AS rn FROM c WHERE branch = 'main'),
folded AS (SELECT * FROM rk WHERE committed_at < TIMESTAMPTZ '{EXPIRE_BEFORE}+00' AND rn > {KEEP_LAST}),
lf AS (SELECT * FROM folded ORDER BY committed_at DESC, snapshot_id DESC LIMIT 1),
base AS ({_state_sql(f"SELECT *, 0 AS seq FROM (SELECT DISTINCT * FROM permit_changes) d WHERE branch = 'main' AND snapshot_id IN (SELECT snapshot_id FROM folded)")})
SELECT snapshot_id, branch, committed_at, rows FROM c
WHERE (branch = 'main' AND snapshot_id NOT IN (SELECT snapshot_id FROM folded))
   OR (branch <> 'main' AND committed_at >= TIMESTAMPTZ '{EXPIRE_BEFORE}+00')
UNION ALL
SELECT lf.snapshot_id, 'main', lf.committed_at, (SELECT count(*) FROM base)::BIGINT FROM lf
"""

_FEED_TIME = "%Y-%m-%dT%H:%M:%S.%g"
PERMITS_UPSERT_SQL = f"""
WITH base AS ({_state_sql(_main_until())}),
feed AS (SELECT DISTINCT eventid, eventtype, borough, category,
                strptime(startdatetime, '{_FEED_TIME}') AS startdatetime,
                strptime(enddatetime, '{_FEED_TIME}') AS enddatetime, parkingheld
         FROM film_permits)
SELECT * FROM feed
UNION ALL
SELECT eventid, eventtype, borough, category, CAST(startdatetime AS TIMESTAMP), CAST(enddatetime AS TIMESTAMP), parkingheld
FROM base WHERE eventid NOT IN (SELECT eventid FROM feed)
"""


def permit_activity_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Permits starting per borough and UTC day, from the published permit table as of AS_OF.

    Borough spellings are normalised (trimmed, capitalised per word) so that
    'manhattan' and 'Manhattan ' count together; a missing borough stays NULL.
    """
    state = Hs.state_at(_log(spark, sf_dir), AS_OF)
    return state.groupBy(F.initcap(F.trim("borough")).alias("borough"), F.to_date("startdatetime").alias("day")).agg(
        F.count(F.lit(1)).alias("permits")
    )


PERMIT_ACTIVITY_BY_DAY_SQL = f"""
SELECT CASE WHEN borough IS NULL THEN NULL
            ELSE array_to_string(list_transform(string_split(lower(trim(borough)), ' '),
                                 lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') END AS borough,
       CAST(startdatetime AS DATE) AS day, count(*)::BIGINT AS permits
FROM ({READ_AS_OF_SQL}) s GROUP BY 1, 2
"""

PERMIT_TIMELINE_SQL = f"""
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY eventid, committed_at, snapshot_id
                               ORDER BY op = 'delete' DESC, {', '.join(f'{c} DESC NULLS LAST' for c in _PAYLOAD)}) AS rn,
         bool_or(op = 'insert') OVER (PARTITION BY eventid ORDER BY committed_at, snapshot_id) AS known
  FROM permit_changes WHERE branch = 'main'),
t AS (SELECT *, lead(committed_at) OVER (PARTITION BY eventid ORDER BY committed_at, snapshot_id) AS valid_to FROM c WHERE rn = 1)
SELECT eventid, snapshot_id, committed_at AS valid_from, valid_to, {', '.join(_PAYLOAD)} FROM t WHERE known AND op <> 'delete'
"""

STALE_STAGED_SETS_SQL = f"""
WITH s AS (SELECT snapshot_id, max(committed_at) AS ts, max(wap_id) AS wap_id, max(base_snapshot_id) AS base FROM permit_changes GROUP BY 1),
c AS (SELECT p.snapshot_id, branch, eventid, op, borough, ts, s.wap_id, base FROM permit_changes p JOIN s USING (snapshot_id)),
sets AS (
  SELECT snapshot_id, branch, any_value(ts) AS ts, any_value(wap_id) AS wap_id, any_value(base) AS base,
         COALESCE(bool_and(COALESCE(borough IN {Q.in_list(BOROUGHS)}, FALSE)) FILTER (op <> 'delete'), TRUE) AS values_ok
  FROM c WHERE branch <> 'main' GROUP BY ALL),
main AS (SELECT DISTINCT snapshot_id, ts, eventid FROM c WHERE branch = 'main'),
hit AS (
  SELECT DISTINCT t.snapshot_id, t.branch, o.eventid
  FROM sets t JOIN c o ON o.snapshot_id = t.snapshot_id AND o.branch = t.branch JOIN main m ON m.eventid = o.eventid AND m.ts <= t.ts
  LEFT JOIN (SELECT DISTINCT snapshot_id, ts FROM main) b ON b.snapshot_id = t.base
  WHERE b.ts IS NULL OR (m.ts, m.snapshot_id) > (b.ts, b.snapshot_id)),
n AS (SELECT snapshot_id, branch, count(*) AS conflicts FROM hit GROUP BY ALL),
w AS (SELECT max(ts) AS now FROM s)
SELECT snapshot_id, wap_id, branch, ts AS committed_at, ((epoch_us(now) - epoch_us(ts)) // 86400000000)::INTEGER AS age_days,
       values_ok, COALESCE(conflicts, 0)::BIGINT AS conflicts, values_ok AND COALESCE(conflicts, 0) = 0 AS passed
FROM sets LEFT JOIN n USING (snapshot_id, branch), w WHERE epoch_us(now) - epoch_us(ts) > {STALE_DAYS} * 86400000000
"""

# Deleting one borough leaves the names in other spellings, so what each session does follows from the names present.
WRITE_AUDIT_PUBLISH_SQL = f"""
WITH p AS (SELECT borough, count(*) AS n, COALESCE(borough IN {Q.in_list(OUTER_BOROUGHS)}, FALSE) AS outer_one FROM film_permits GROUP BY 1),
a AS (
  SELECT COALESCE(bool_and(outer_one) FILTER (borough IS DISTINCT FROM 'Manhattan'), FALSE) AND count_if(outer_one) = 4 AS first_passes,
         count_if(outer_one) = 4 AS second_passes FROM p),
one AS (SELECT borough, n AS before, CASE WHEN borough = 'Manhattan' THEN 0 ELSE n END AS staged, outer_one FROM p),
two AS (SELECT borough, CASE WHEN first_passes THEN staged ELSE before END AS before, outer_one FROM one, a)
SELECT 'drop_manhattan' AS session, borough, before::BIGINT AS before, staged::BIGINT AS staged,
       (CASE WHEN first_passes THEN staged ELSE before END)::BIGINT AS after, first_passes AS passed FROM one, a
UNION ALL
SELECT 'drop_unexpected', borough, before::BIGINT, (CASE WHEN outer_one THEN before ELSE 0 END)::BIGINT,
       (CASE WHEN outer_one OR NOT second_passes THEN before ELSE 0 END)::BIGINT, second_passes FROM two, a WHERE before > 0
"""
