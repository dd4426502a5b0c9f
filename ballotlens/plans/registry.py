"""Jobs over the zone registry: which machine each section expects, and how
the registry relates to the machines that actually logged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.scalars import parse_device_id, parse_timestamp
from ballotlens.operators import votes
from ballotlens.plans.common import prepare_session, typed_log
from ballotlens.plans.oracle_sql import PAIRS_CTE, PARSED_CTE, SESSIONS_CTE, with_ctes
from ballotlens.sinks.versioned import commit_version, read_current
from ballotlens.sinks.writers import overwrite_parquet
from ballotlens.sources.tables import zone_rows

log = logging.getLogger(__name__)

REGISTRY_COLUMNS = (
    "AA_ELEICAO", "CD_PLEITO", "SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO", "NR_ZONA", "NR_URNA_ESPERADA",
)
ALL_REGISTRY_COLUMNS = (
    "AA_ELEICAO", "CD_PLEITO", "SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO", "NR_ZONA", "NR_SECAO",
    "NR_LOCAL_VOTACAO", "NR_URNA_ESPERADA", "DT_GERACAO",
)
SECTION_KEY = ("CD_PLEITO", "SG_UF", "CD_MUNICIPIO", "NR_ZONA", "NR_SECAO")


def distinct_assignments(rows: DataFrame) -> DataFrame:
    """Distinct zone-to-machine assignments (seven columns, NULLs equal,
    text compared exactly)."""
    return rows.select(*REGISTRY_COLUMNS).distinct()


def publish_zone_registry(registry: DataFrame, output_path: str) -> int:
    """Replace the registry dataset, partitioned by state, and return (and
    log) the number of rows written."""
    written = overwrite_parquet(registry, output_path, partition_by=["SG_UF"])
    log.info("zone registry: %d rows written to %s", written, output_path)
    return written


def zone_registry(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Distinct zone-to-machine assignments. With ``output_path`` the
    dataset is replaced there, partitioned by state (its own path, apart
    from any report)."""
    prepare_session(spark)
    registry = distinct_assignments(zone_rows(spark, data_dir))
    if output_path:
        publish_zone_registry(registry, output_path)
    return registry


ZONE_REGISTRY_SQL = f"SELECT DISTINCT {', '.join(REGISTRY_COLUMNS)} FROM zone_rows"


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines expected in two or more sections of the same contest."""
    z = zone_rows(spark, data_dir).where(F.col("NR_URNA_ESPERADA").isNotNull())
    per = z.groupBy("CD_PLEITO", "NR_URNA_ESPERADA").agg(
        F.count_distinct(F.struct("CD_MUNICIPIO", "NR_ZONA", "NR_SECAO")).alias("sections"))
    return per.where(F.col("sections") >= 2)


REGISTRY_CONFLICTS_SQL = """
SELECT CD_PLEITO, NR_URNA_ESPERADA, count(*) AS sections FROM (
  SELECT DISTINCT CD_PLEITO, NR_URNA_ESPERADA, CD_MUNICIPIO, NR_ZONA, NR_SECAO FROM zone_rows
  WHERE NR_URNA_ESPERADA IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 2"""


def normal_name(name: F.Column) -> F.Column:
    """Upper case (accents kept), outer white space removed and inner runs of
    white space made one space."""
    return F.upper(F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " "))


def municipality_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality codes written with more than one name."""
    names = zone_rows(spark, data_dir).where(F.col("NM_MUNICIPIO").isNotNull()).select(
        "CD_MUNICIPIO", "NM_MUNICIPIO").distinct()
    per = names.groupBy("CD_MUNICIPIO").agg(
        F.array_sort(F.collect_list("NM_MUNICIPIO")).alias("names"),
        F.count_distinct(normal_name(F.col("NM_MUNICIPIO"))).alias("forms"))
    return per.where(F.size("names") >= 2)


MUNICIPALITY_NAME_VARIANTS_SQL = r"""
SELECT CD_MUNICIPIO, list_sort(list(DISTINCT NM_MUNICIPIO)) AS names,
       count(DISTINCT upper(regexp_replace(regexp_replace(NM_MUNICIPIO, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS forms
FROM zone_rows WHERE NM_MUNICIPIO IS NOT NULL GROUP BY CD_MUNICIPIO HAVING count(DISTINCT NM_MUNICIPIO) >= 2"""


def logged_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL machine codes of all log lines (one row per machine,
    aggregated map-side)."""
    return typed_log(spark, data_dir).where(F.col("device_id").isNotNull()).select("device_id").distinct()


def registry_coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and contest: sections, expected machines, and how many of
    those machines logged anything."""
    z = zone_rows(spark, data_dir)
    seen = logged_devices(spark, data_dir).withColumn("logged", F.lit(True))
    joined = z.join(seen, z["NR_URNA_ESPERADA"] == seen["device_id"], "left")
    return joined.groupBy("SG_UF", "CD_PLEITO").agg(
        F.count_distinct(F.struct("CD_MUNICIPIO", "NR_ZONA", "NR_SECAO")).alias("sections"),
        F.count_distinct("NR_URNA_ESPERADA").alias("machines"),
        F.count_distinct(F.when(F.col("logged"), F.col("NR_URNA_ESPERADA"))).alias("logged"),
    )


REGISTRY_COVERAGE_BY_STATE_SQL = with_ctes(PARSED_CTE) + """
, seen AS (SELECT DISTINCT device_id FROM parsed WHERE device_id IS NOT NULL)
SELECT SG_UF, CD_PLEITO, count(DISTINCT (CD_MUNICIPIO, NR_ZONA, NR_SECAO)) AS sections,
       count(DISTINCT NR_URNA_ESPERADA) AS machines,
       count(DISTINCT CASE WHEN s.device_id IS NOT NULL THEN NR_URNA_ESPERADA END) AS logged
FROM zone_rows z LEFT JOIN seen s ON z.NR_URNA_ESPERADA = s.device_id GROUP BY SG_UF, CD_PLEITO"""


def silent_expected_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected machines that never appear in any log line."""
    z = zone_rows(spark, data_dir).where(F.col("NR_URNA_ESPERADA").isNotNull())
    seen = logged_devices(spark, data_dir)
    silent = z.join(seen, z["NR_URNA_ESPERADA"] == seen["device_id"], "left_anti")
    return silent.groupBy("NR_URNA_ESPERADA").agg(
        F.count_distinct(F.struct("CD_PLEITO", "CD_MUNICIPIO", "NR_ZONA", "NR_SECAO")).alias("sections"),
        F.array_sort(F.collect_set("SG_UF")).alias("states"))


SILENT_EXPECTED_MACHINES_SQL = with_ctes(PARSED_CTE) + """
, seen AS (SELECT DISTINCT device_id FROM parsed WHERE device_id IS NOT NULL)
SELECT NR_URNA_ESPERADA, count(DISTINCT (CD_PLEITO, CD_MUNICIPIO, NR_ZONA, NR_SECAO)) AS sections,
       coalesce(list_sort(list(DISTINCT SG_UF) FILTER (WHERE SG_UF IS NOT NULL)), []) AS states
FROM zone_rows WHERE NR_URNA_ESPERADA IS NOT NULL
  AND NR_URNA_ESPERADA NOT IN (SELECT device_id FROM seen)
GROUP BY NR_URNA_ESPERADA"""


def unexpected_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines that recorded votes in a section whose registry rows expect a
    different machine, or no registry row at all."""
    s = votes.vote_sessions(typed_log(spark, data_dir)).select(
        "device_id",
        parse_device_id("municipality").alias("municipality"),
        parse_device_id("zone").alias("zone"),
        parse_device_id("section").alias("section"),
    ).where(F.col("device_id").isNotNull() & F.col("municipality").isNotNull()
            & F.col("zone").isNotNull() & F.col("section").isNotNull())
    per = s.groupBy("device_id", "municipality", "zone", "section").agg(F.count(F.lit(1)).alias("votes"))
    z = zone_rows(spark, data_dir)
    expected = z.groupBy(
        F.col("CD_MUNICIPIO").alias("municipality"), F.col("NR_ZONA").alias("zone"),
        F.col("NR_SECAO").alias("section"),
    ).agg(F.array_sort(F.collect_set("NR_URNA_ESPERADA")).alias("expected"))
    joined = per.join(expected, ["municipality", "zone", "section"], "left").withColumn(
        "expected", F.coalesce(F.col("expected"), F.array().cast("array<int>")))
    return joined.where(~F.array_contains("expected", F.col("device_id"))).select(
        "device_id", "municipality", "zone", "section", "votes", "expected")


UNEXPECTED_DEVICES_SQL = with_ctes(PARSED_CTE, SESSIONS_CTE) + """
, s AS (
  SELECT device_id,
    CASE WHEN regexp_full_match(municipality, '[+-]?[0-9]+') THEN TRY_CAST(municipality AS INTEGER) END AS municipality,
    CASE WHEN regexp_full_match(zone, '[+-]?[0-9]+') THEN TRY_CAST(zone AS INTEGER) END AS zone,
    CASE WHEN regexp_full_match(section, '[+-]?[0-9]+') THEN TRY_CAST(section AS INTEGER) END AS section
  FROM sessions WHERE device_id IS NOT NULL
), e AS (
  SELECT CD_MUNICIPIO, NR_ZONA, NR_SECAO,
         coalesce(list_sort(list(DISTINCT NR_URNA_ESPERADA) FILTER (WHERE NR_URNA_ESPERADA IS NOT NULL)), []) AS expected
  FROM zone_rows GROUP BY ALL
)
SELECT s.device_id, s.municipality, s.zone, s.section, count(*) AS votes, coalesce(any_value(e.expected), []) AS expected
FROM s LEFT JOIN e ON s.municipality = e.CD_MUNICIPIO AND s.zone = e.NR_ZONA AND s.section = e.NR_SECAO
WHERE s.municipality IS NOT NULL AND s.zone IS NOT NULL AND s.section IS NOT NULL
  AND NOT list_contains(coalesce(e.expected, []), s.device_id)
GROUP BY s.device_id, s.municipality, s.zone, s.section"""


def fast_votes_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fast-vote report with where the registry expects each machine."""
    from ballotlens.plans.logs import fast_vote_report

    report = fast_vote_report(spark, data_dir)
    places = zone_rows(spark, data_dir).where(F.col("NR_URNA_ESPERADA").isNotNull()).select(
        "NR_URNA_ESPERADA", "SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO", "NR_ZONA").distinct()
    joined = report.join(places, report["device_id"] == places["NR_URNA_ESPERADA"], "left")
    return joined.select("device_id", "duration_sec", "occurrences", "SG_UF", "CD_MUNICIPIO",
                         "NM_MUNICIPIO", "NR_ZONA")


FAST_VOTES_BY_ZONE_SQL = with_ctes(PARSED_CTE, PAIRS_CTE) + """
, report AS (
  SELECT device_id, duration_sec, count(*) AS occurrences FROM pairs
  WHERE duration_sec BETWEEN 0 AND 5 GROUP BY ALL HAVING count(*) >= 10
), places AS (
  SELECT DISTINCT NR_URNA_ESPERADA, SG_UF, CD_MUNICIPIO, NM_MUNICIPIO, NR_ZONA FROM zone_rows
)
SELECT r.device_id, r.duration_sec, r.occurrences, p.SG_UF, p.CD_MUNICIPIO, p.NM_MUNICIPIO, p.NR_ZONA
FROM report r LEFT JOIN places p ON r.device_id = p.NR_URNA_ESPERADA"""


def latest_per_section(rows: DataFrame) -> DataFrame:
    """One row per section key: the latest generated version; among equal
    times a non-NULL expected machine wins, then the larger one, then the
    greater municipality name. The choice is a max over a total order, so the
    result does not depend on delivery order."""
    rank = F.struct(
        parse_timestamp("DT_GERACAO").alias("t"),
        F.col("NR_URNA_ESPERADA").isNotNull().alias("has_machine"),
        F.col("NR_URNA_ESPERADA").alias("machine"),
        F.col("NM_MUNICIPIO").alias("name"),
        *[F.col(c) for c in ALL_REGISTRY_COLUMNS],
    )
    best = rows.groupBy(*SECTION_KEY).agg(F.max(rank).alias("best"))
    return best.select(*[F.col("best")[c].alias(c) for c in ALL_REGISTRY_COLUMNS])


def merge_registry(current: DataFrame | None, delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a delivery into the current registry table by section key.
    Returns (merged table, rejected rows with a NULL in the key)."""
    rows = delivery.select(*ALL_REGISTRY_COLUMNS)
    null_key = None
    for c in SECTION_KEY:
        cond = F.col(c).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    rejects = rows.where(null_key)
    good = rows.where(~null_key)
    if current is not None:
        good = current.select(*ALL_REGISTRY_COLUMNS).unionByName(good)
    return latest_per_section(good), rejects


def zone_registry_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None,
                         reject_path: str | None = None) -> DataFrame:
    """Keep one current registry row per contest and section. With
    ``table_path`` the delivery is merged into that versioned table (a new
    committed version per run) and rejected rows are appended to
    ``reject_path``."""
    prepare_session(spark)
    delivery = zone_rows(spark, data_dir)
    current = read_current(spark, table_path) if table_path else None
    merged, rejects = merge_registry(current, delivery)
    if table_path:
        commit_version(merged, table_path)
        merged = read_current(spark, table_path)
    if reject_path:
        rejects.write.mode("append").parquet(reject_path)
    return merged


ZONE_REGISTRY_UPSERT_SQL = """
SELECT AA_ELEICAO, CD_PLEITO, SG_UF, CD_MUNICIPIO, NM_MUNICIPIO, NR_ZONA, NR_SECAO, NR_LOCAL_VOTACAO,
       NR_URNA_ESPERADA, DT_GERACAO
FROM zone_rows
WHERE CD_PLEITO IS NOT NULL AND SG_UF IS NOT NULL AND CD_MUNICIPIO IS NOT NULL AND NR_ZONA IS NOT NULL
  AND NR_SECAO IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY CD_PLEITO, SG_UF, CD_MUNICIPIO, NR_ZONA, NR_SECAO
  ORDER BY CASE WHEN regexp_full_match(DT_GERACAO, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(DT_GERACAO, '%d/%m/%Y %H:%M:%S') END DESC NULLS LAST,
           NR_URNA_ESPERADA IS NOT NULL DESC, NR_URNA_ESPERADA DESC NULLS LAST, NM_MUNICIPIO DESC NULLS LAST,
           AA_ELEICAO DESC NULLS LAST, NR_LOCAL_VOTACAO DESC NULLS LAST, DT_GERACAO DESC NULLS LAST) = 1"""
