"""Plant register upkeep: analyst edit batches, merges, searches and paging.

Edit batches apply in ``batch_id`` order, each whole or not at all, and each
sees the results of earlier batches.  ``apply_project_changes`` reaches that
sequential result without a loop over batches on the driver doing row work:
it guesses every batch's decision, recomputes all decisions at once from the
guess (a batch's decision only depends on earlier batches), and repeats until
nothing changes.  Batch ``k`` is settled after at most ``k`` rounds, so the
loop ends with the exact sequential answer; in practice in two or three.
Each round is a handful of joins over the whole edit table, and only one
small row per batch travels to the driver to test for the fixpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe import session
from gridframe.functions.text import text_key
from gridframe.operators.changes import fingerprint, latest_per_key, merge_update, upsert
from gridframe.operators.reshape import number_rows
from gridframe.sources import sinks
from gridframe.sources.tables import read_raw, read_table
from gridframe.plans.sqltext import key

# Register columns an accepted Update overwrites, nulls included.
UPDATE_COLUMNS = [
    "name", "plant_type", "plant_tech", "fuel", "status", "start_date", "end_date",
    "available_mw", "heat_rate", "zone", "market", "country",
]
REGISTER_COLUMNS = [
    "plant_id", "name", "plant_type", "plant_tech", "fuel", "second_fuel", "status",
    "start_date", "end_date", "available_mw", "heat_rate", "province", "zone", "market", "country",
]


def _action(edits: DataFrame) -> DataFrame:
    return edits.withColumn("_act", text_key("action"))


def edit_batch_checks(register: DataFrame, edits: DataFrame) -> DataFrame:
    """Per batch, checked against the register alone: update and new-plant
    counts, the reasons a part would fail, and whether each part passes."""
    e = _action(edits)
    ids = register.select(F.col("plant_id").alias("_rid")).distinct()
    names = register.select(text_key("name").alias("_nkey")).distinct().withColumn("_in_reg", F.lit(True))
    upd = e.where(F.col("_act") == "update")
    per_id = upd.where(F.col("plant_id").isNotNull()).groupBy("batch_id", "plant_id").agg(
        F.count(F.lit(1)).alias("_n"))
    per_id = per_id.join(ids, per_id.plant_id == ids._rid, "left")
    upd_stats = per_id.groupBy("batch_id").agg(
        F.sum(F.col("_n") - 1).alias("repeated_ids"),
        F.sum(F.when(F.col("_rid").isNull(), F.col("_n")).otherwise(0)).alias("unknown_ids"),
    )
    # Counted per (batch, name) with a map-side combine, so one name repeated
    # many times in a batch moves as a few rows.
    per_name = e.where(F.col("_act") == "new").groupBy("batch_id", text_key("name").alias("_nkey")).agg(
        F.count(F.lit(1)).alias("_same"))
    per_name = per_name.join(names, "_nkey", "left")
    clash = F.col("_in_reg").isNotNull() | (F.col("_same") > 1)
    new_stats = per_name.groupBy("batch_id").agg(
        F.sum(F.when(clash, F.col("_same")).otherwise(0)).alias("name_clashes"))
    base = e.groupBy("batch_id").agg(
        F.sum(F.when(F.col("_act") == "update", 1).otherwise(0)).alias("updates"),
        F.sum(F.when((F.col("_act") == "update") & F.col("plant_id").isNull(), 1).otherwise(0)).alias("null_ids"),
        F.sum(F.when(F.col("_act") == "new", 1).otherwise(0)).alias("news"),
        F.sum(F.when(F.coalesce(~F.col("_act").isin("update", "new"), F.lit(True)), 1).otherwise(0)).alias("ignored"),
    )
    out = base.join(upd_stats, "batch_id", "left").join(new_stats, "batch_id", "left")
    out = out.fillna(0, ["repeated_ids", "unknown_ids", "name_clashes"])
    return out.select(
        "batch_id",
        F.col("updates").cast("long"), F.col("repeated_ids").cast("long"),
        F.col("null_ids").cast("long"), F.col("unknown_ids").cast("long"),
        ((F.col("repeated_ids") == 0) & (F.col("null_ids") == 0) & (F.col("unknown_ids") == 0)).alias("updates_pass"),
        F.col("news").cast("long"), F.col("name_clashes").cast("long"),
        (F.col("name_clashes") == 0).alias("news_pass"),
        F.col("ignored").cast("long"),
    )


def _decide(register: DataFrame, upd: DataFrame, new: DataFrame, decisions: DataFrame, max_id):
    """Decisions of every batch given a guess of all decisions.

    Returns (decisions, accepted updates, accepted new plants with IDs)."""
    acc_new = new.join(decisions.where("new_ok").select("batch_id"), "batch_id", "left_semi")
    numbered = number_rows(acc_new, ["batch_id", "edit_id"], "_rank")
    numbered = numbered.withColumn("new_id", (F.lit(max_id) + F.col("_rank") + 1).cast("long"))
    per_batch = numbered.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_k"))
    k_before = decisions.select("batch_id").join(per_batch, "batch_id", "left").withColumn(
        "k_before",
        F.coalesce(F.sum(F.coalesce("_k", F.lit(0))).over(
            Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("batch_id", "k_before")

    # Updates: non-null, distinct within the batch, and naming a plant that exists
    # before the batch (an original plant or one created by an earlier batch).
    ids = register.select(F.col("plant_id").alias("_rid")).distinct()
    # Update rows counted per (batch, plant) with a map-side combine first, so a
    # plant named many times in one batch moves as a few rows.
    per_id = upd.groupBy("batch_id", "plant_id").agg(F.count(F.lit(1)).alias("_dup"))
    u = per_id.join(F.broadcast(k_before), "batch_id").join(ids, F.col("plant_id") == F.col("_rid"), "left")
    known = F.col("_rid").isNotNull() | (
        (F.col("plant_id") > F.lit(max_id)) & (F.col("plant_id") <= F.lit(max_id) + F.col("k_before")))
    bad = F.col("plant_id").isNull() | (F.col("_dup") > 1) | ~known
    upd_ok = u.groupBy("batch_id").agg(F.max(F.when(bad, 1).otherwise(0)).alias("_bad")).select(
        "batch_id", (F.col("_bad") == 0).alias("upd_ok"))
    guess_upd = upd.join(decisions.where("upd_ok").select("batch_id"), "batch_id", "left_semi")

    # Name of every plant over batch time: an interval of batch ids in which a
    # name is current.  Original names hold from the start; new plants from
    # after their batch; an accepted update replaces the name after its batch.
    orig = register.select("plant_id", F.lit(None).cast("long").alias("from_b"), text_key("name").alias("_nkey"))
    born = numbered.select(F.col("new_id").alias("plant_id"), F.col("batch_id").alias("from_b"),
                           text_key("name").alias("_nkey"))
    renames = guess_upd.select("plant_id", F.col("batch_id").alias("from_b"), text_key("name").alias("_nkey"))
    events = orig.unionByName(born).unionByName(renames)
    w = Window.partitionBy("plant_id").orderBy(F.col("from_b").asc_nulls_first())
    spans = events.withColumn("to_b", F.lead("from_b").over(w))
    nkey_new = new.withColumn("_nkey", text_key("name"))
    hits = nkey_new.alias("n").join(spans.alias("s"), "_nkey").where(
        (F.col("s.from_b").isNull() | (F.col("s.from_b") < F.col("n.batch_id")))
        & (F.col("s.to_b").isNull() | (F.col("n.batch_id") <= F.col("s.to_b")))
    ).select(F.col("n.batch_id").alias("batch_id")).distinct().withColumn("_hit", F.lit(True))
    same = nkey_new.groupBy("batch_id", "_nkey").count().where("count > 1").select("batch_id").distinct() \
        .withColumn("_same", F.lit(True))
    new_ok = decisions.select("batch_id").join(hits, "batch_id", "left").join(same, "batch_id", "left").select(
        "batch_id", (~(F.coalesce("_hit", F.lit(False)) | F.coalesce("_same", F.lit(False)))).alias("new_ok"))
    out = decisions.select("batch_id").join(upd_ok, "batch_id", "left").join(new_ok, "batch_id").select(
        "batch_id", F.coalesce("upd_ok", F.lit(True)).alias("upd_ok"), "new_ok")
    return out, guess_upd, numbered


def resolve_batches(spark: SparkSession, register: DataFrame, edits: DataFrame):
    """Iterate batch decisions to the sequential fixpoint.

    Returns (decisions, accepted updates, accepted new plants)."""
    # The edits are read in every round: save the ones that act once, so rounds
    # read saved rows (and a lost executor recomputes from them).
    session.checkpoint_dir(spark)
    e = _action(edits).where(F.col("_act").isin("update", "new")).checkpoint(eager=True)
    upd = e.where(F.col("_act") == "update")
    new = e.where(F.col("_act") == "new")
    max_id = register.agg(F.max("plant_id")).first()[0] or 0
    batches = _action(edits).select("batch_id").distinct()
    decisions = batches.select("batch_id", F.lit(True).alias("upd_ok"), F.lit(True).alias("new_ok"))
    decisions = decisions.checkpoint()
    n_batches = decisions.count()
    for _ in range(n_batches + 1):
        nxt, acc_upd, acc_new = _decide(register, upd, new, decisions, max_id)
        nxt = nxt.checkpoint()
        diff = nxt.join(decisions.withColumnsRenamed({"upd_ok": "_u", "new_ok": "_n"}), "batch_id").where(
            (F.col("upd_ok") != F.col("_u")) | (F.col("new_ok") != F.col("_n"))).limit(1).count()
        decisions = nxt
        if diff == 0:
            break
    _, acc_upd, acc_new = _decide(register, upd, new, decisions, max_id)
    return decisions, acc_upd, acc_new


def apply_project_changes(spark: SparkSession, register: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The register after all accepted batches, and the decision per batch."""
    decisions, acc_upd, acc_new = resolve_batches(spark, register, edits)
    last = latest_per_key(acc_upd, ["plant_id"], [F.col("batch_id").desc()])
    updated = merge_update(register.select(*REGISTER_COLUMNS), last, ["plant_id"], UPDATE_COLUMNS)
    added = acc_new.select(
        F.col("new_id").alias("plant_id"), *[c for c in UPDATE_COLUMNS]
    ).withColumns({"second_fuel": F.lit(None).cast("string"), "province": F.lit(None).cast("string")})
    new_last = latest_per_key(acc_upd, ["plant_id"], [F.col("batch_id").desc()])
    added = merge_update(added.select(*REGISTER_COLUMNS), new_last, ["plant_id"], UPDATE_COLUMNS)
    return updated.unionByName(added), decisions


def apply_project_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and apply the edit batches; write rejected batches with their
    reason, the new register to a new location, and archive the new register
    when its content changed.  Returns the new register."""
    out_dir = out_dir or session.run_dir(spark, "apply_project_changes")
    register = read_table(spark, data_dir, "plant_register")
    edits = read_table(spark, data_dir, "register_edits")
    result, decisions = apply_project_changes(spark, register, edits)
    checks = edit_batch_checks(register, edits)
    rejected = decisions.where(~F.col("upd_ok") | ~F.col("new_ok")).join(checks, "batch_id", "left").select(
        "batch_id",
        F.when(~F.col("upd_ok"), "updates rejected: null, repeated or unknown plant ids").alias("updates_reason"),
        F.when(~F.col("new_ok"), "new plants rejected: name clash").alias("news_reason"),
    )
    sinks.write_table(rejected, f"{out_dir}/rejected_batches")
    sinks.write_table(result, f"{out_dir}/register")
    new_register = spark.read.parquet(f"{out_dir}/register")
    # Archive only when the register's content changed (order-free fingerprints
    # of the old and new register differ), not merely when a batch passed.
    before = fingerprint(register.select(*REGISTER_COLUMNS)).first()["fingerprint"]
    after = fingerprint(new_register).first()["fingerprint"]
    if before != after:
        stamp = session.run_time().strftime("%Y-%m-%dT%H:%M:%S")
        sinks.archive(new_register.withColumns({"cycle": F.lit("register"), "dataset": F.lit(stamp)}),
                      f"{out_dir}/register_archive", ["cycle", "dataset"])
    return new_register


def edit_batch_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return edit_batch_checks(read_table(spark, data_dir, "plant_register"), read_table(spark, data_dir, "register_edits"))


def merge_update_register(register: DataFrame, edits: DataFrame) -> DataFrame:
    """Latest Update per plant overwrites capacity, status and dates."""
    src = _action(edits).where((F.col("_act") == "update") & F.col("plant_id").isNotNull())
    src = latest_per_key(src, ["plant_id"], [F.col("submitted_at").desc(), F.col("edit_id").desc()])
    cols = ["available_mw", "status", "start_date", "end_date"]
    return merge_update(register.select("plant_id", "name", *cols), src, ["plant_id"], cols)


def upsert_register(register: DataFrame, edits: DataFrame) -> DataFrame:
    """Latest edit per plant_id updates matched plants and inserts the rest."""
    src = edits.where(F.col("plant_id").isNotNull())
    src = latest_per_key(src, ["plant_id"], [F.col("submitted_at").desc(), F.col("edit_id").desc()])
    cols = ["name", "plant_type", "status", "available_mw", "zone"]
    return upsert(register, src, ["plant_id"], cols)


def assign_new_ids(register: DataFrame, edits: DataFrame) -> DataFrame:
    """New rows keep their plant_id or are numbered after the larger maximum."""
    from gridframe.operators.changes import assign_keys

    batch = _action(edits).where(F.col("_act") == "new").select("edit_id", "name", "plant_id")
    top = register.select("plant_id").unionByName(batch.select("plant_id")).agg(
        F.coalesce(F.max("plant_id"), F.lit(0)).alias("m"))
    return assign_keys(batch, "plant_id", "edit_id", top.scalar())


def register_search(register: DataFrame, keyword: str = "kestrel") -> DataFrame:
    """Rows where the text of any column contains ``keyword``, case ignored."""
    kw = keyword.lower()
    texts = []
    for f in register.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            plain = F.regexp_replace(F.format_string("%.10f", c), r"(\.\d*?)0+$", "$1")
            plain = F.when(c.isNotNull(), F.regexp_replace(plain, r"\.$", ""))
            texts.append(plain)
        else:
            texts.append(c.cast("string"))
    hit = F.lit(False)
    for t in texts:
        hit = hit | F.coalesce(F.lower(t).contains(kw), F.lit(False))
    return register.where(hit).select("plant_id", "name", "zone", "status")


def register_page(register: DataFrame, page: int = 3, size: int = 50) -> DataFrame:
    """One page of the register by capacity (nulls first), then plant_id."""
    order = [F.col("available_mw").desc_nulls_first(), F.col("plant_id").asc()]
    start = (page - 1) * size
    rows = register.orderBy(*order).offset(start).limit(size)
    return rows.select(
        (F.row_number().over(Window.orderBy(*order)) + start).cast("long").alias("position"),
        "plant_id", "name", "available_mw",
    )


def merge_update_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_update_register(read_table(spark, data_dir, "plant_register"), read_table(spark, data_dir, "register_edits"))


def upsert_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_register(read_table(spark, data_dir, "plant_register"), read_table(spark, data_dir, "register_edits"))


def assign_new_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_new_ids(read_table(spark, data_dir, "plant_register"), read_table(spark, data_dir, "register_edits"))


def register_search_job(spark: SparkSession, data_dir: str, keyword: str = "kestrel") -> DataFrame:
    return register_search(read_raw(spark, data_dir, "plant_register"), keyword)


def register_page_job(spark: SparkSession, data_dir: str, page: int = 3, size: int = 50) -> DataFrame:
    return register_page(read_table(spark, data_dir, "plant_register"), page, size)


# ------------------------------------------------------------- reference SQL
# DuckDB statements of the register jobs with their default parameters.


EDIT_BATCH_CHECKS_SQL = f"""
WITH e AS (SELECT *, {key('action')} AS act FROM register_edits),
upd_stats AS (
  SELECT batch_id,
         count(plant_id) - count(DISTINCT plant_id) AS repeated_ids,
         count(*) FILTER (WHERE plant_id IS NOT NULL
                          AND plant_id NOT IN (SELECT plant_id FROM plant_register)) AS unknown_ids
  FROM e WHERE act = 'update' GROUP BY batch_id),
new AS (
  SELECT batch_id, {key('name')} AS nk,
         count(*) OVER (PARTITION BY batch_id, {key('name')}) AS same
  FROM e WHERE act = 'new'),
new_stats AS (
  SELECT batch_id,
         count(*) FILTER (WHERE nk IN (SELECT {key('name')} FROM plant_register) OR same > 1) AS name_clashes
  FROM new GROUP BY batch_id),
base AS (
  SELECT batch_id, count(*) FILTER (WHERE act = 'update') AS updates,
         count(*) FILTER (WHERE act = 'update' AND plant_id IS NULL) AS null_ids,
         count(*) FILTER (WHERE act = 'new') AS news,
         count(*) FILTER (WHERE act IS NULL OR act NOT IN ('update', 'new')) AS ignored
  FROM e GROUP BY batch_id)
SELECT b.batch_id, b.updates, coalesce(u.repeated_ids, 0) AS repeated_ids, b.null_ids,
       coalesce(u.unknown_ids, 0) AS unknown_ids,
       coalesce(u.repeated_ids, 0) = 0 AND b.null_ids = 0 AND coalesce(u.unknown_ids, 0) = 0 AS updates_pass,
       b.news, coalesce(n.name_clashes, 0) AS name_clashes, coalesce(n.name_clashes, 0) = 0 AS news_pass,
       b.ignored
FROM base b LEFT JOIN upd_stats u USING (batch_id) LEFT JOIN new_stats n USING (batch_id)
"""

MERGE_UPDATE_REGISTER_SQL = f"""
WITH src AS (
  SELECT * FROM register_edits WHERE {key('action')} = 'update' AND plant_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY submitted_at DESC, edit_id DESC) = 1)
SELECT r.plant_id, r.name,
       CASE WHEN s.plant_id IS NULL THEN r.available_mw ELSE s.available_mw END AS available_mw,
       CASE WHEN s.plant_id IS NULL THEN r.status ELSE s.status END AS status,
       CASE WHEN s.plant_id IS NULL THEN r.start_date ELSE s.start_date END AS start_date,
       CASE WHEN s.plant_id IS NULL THEN r.end_date ELSE s.end_date END AS end_date
FROM plant_register r LEFT JOIN src s ON r.plant_id = s.plant_id
"""

UPSERT_REGISTER_SQL = """
WITH src AS (
  SELECT * FROM register_edits WHERE plant_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY submitted_at DESC, edit_id DESC) = 1)
SELECT coalesce(s.plant_id, r.plant_id) AS plant_id,
       CASE WHEN s.plant_id IS NULL THEN r.name ELSE s.name END AS name,
       CASE WHEN s.plant_id IS NULL THEN r.plant_type ELSE s.plant_type END AS plant_type,
       CASE WHEN s.plant_id IS NULL THEN r.status ELSE s.status END AS status,
       CASE WHEN s.plant_id IS NULL THEN r.available_mw ELSE s.available_mw END AS available_mw,
       CASE WHEN s.plant_id IS NULL THEN r.zone ELSE s.zone END AS zone,
       CASE WHEN s.plant_id IS NOT NULL AND r.plant_id IS NOT NULL THEN 'both'
            WHEN r.plant_id IS NOT NULL THEN 'target' ELSE 'source' END AS origin
FROM plant_register r FULL JOIN src s ON r.plant_id = s.plant_id
"""

ASSIGN_NEW_IDS_SQL = f"""
WITH b AS (SELECT edit_id, name, plant_id FROM register_edits WHERE {key('action')} = 'new'),
m AS (SELECT greatest(coalesce((SELECT max(plant_id) FROM plant_register), 0),
                      coalesce((SELECT max(plant_id) FROM b), 0)) AS m)
SELECT edit_id, name, plant_id FROM b WHERE plant_id IS NOT NULL
UNION ALL
SELECT edit_id, name, (SELECT m FROM m) + row_number() OVER (ORDER BY edit_id) FROM b WHERE plant_id IS NULL
"""

REGISTER_SEARCH_SQL = """
SELECT plant_id, name, zone, status FROM plant_register
WHERE list_bool_or([contains(lower(CAST(c AS VARCHAR)), 'kestrel') FOR c IN [
  CAST(plant_id AS VARCHAR), name, plant_type, plant_tech, fuel, second_fuel, status,
  CAST(start_date AS VARCHAR), CAST(end_date AS VARCHAR), CAST(available_mw AS VARCHAR),
  CAST(heat_rate AS VARCHAR), province, zone, market, country, CAST(updated_at AS VARCHAR)]])
"""

REGISTER_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY available_mw DESC NULLS FIRST, plant_id) AS position,
         plant_id, name, available_mw
  FROM plant_register)
WHERE position BETWEEN 101 AND 150
"""
