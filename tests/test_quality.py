"""Landing, health checks, key conflicts and quarantine."""

import os

import pytest
from conftest import duck_connection
from edge_star import edge_star
from helpers import rows_of, sql_rows
from pyspark.sql import functions as F

from martlens.sources import conformed, quality
from martlens.sources.star import FACT, SchemaError, TABLES


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_ingest_counts_and_rerun_replaces(spark, source, scratch):
    first = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in quality.star_ingest(spark, source, scratch).collect()}
    assert set(first) == set(TABLES) and all(a == b for a, b in first.values())
    again = {r["table_name"]: r["rows_written"] for r in quality.star_ingest(spark, source, scratch).collect()}
    assert again == {k: v[1] for k, v in first.items()}


def test_ingest_fails_before_writing_on_missing_column(spark, source, scratch):
    broken = f"{scratch}/broken"
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == FACT:
            df = df.drop("profit")
        df.write.parquet(f"{broken}/{name}.parquet")
    with pytest.raises(SchemaError, match="profit"):
        quality.star_ingest(spark, broken, f"{scratch}/landed")
    assert not os.path.exists(f"{scratch}/landed")


def test_ingest_rejects_a_narrowing_type(spark, source, scratch):
    broken = f"{scratch}/narrow"
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == FACT:
            df = df.withColumn("sales", F.col("sales").cast("decimal(20,4)"))
        df.write.parquet(f"{broken}/{name}.parquet")
    with pytest.raises(SchemaError, match="sales"):
        quality.read_raw(spark, broken)


@pytest.mark.parametrize(
    "job,sql",
    [
        (quality.star_load_validation, quality.STAR_LOAD_VALIDATION_SQL),
        (quality.dimension_key_conflicts, quality.DIMENSION_KEY_CONFLICTS_SQL),
    ],
)
def test_checks_match_reference_sql(spark, source, job, sql):
    assert rows_of(job(spark, source)) == sql_rows(duck_connection(source), sql)


def test_quarantine_never_drops_a_line(spark, source, scratch):
    quarantined = quality.fact_line_quarantine(spark, source, scratch)
    assert rows_of(quarantined) == sql_rows(duck_connection(source), quality.FACT_LINE_QUARANTINE_SQL)
    clean = spark.read.parquet(f"{scratch}/clean")
    fact = quality.read_raw(spark, source)[FACT]
    bad_ids = quarantined.select("market_fact_id").distinct()
    kept = fact.distinct().join(bad_ids, "market_fact_id", "left_anti").count()
    assert clean.count() == kept
    whole = spark.read.parquet(f"{scratch}/quarantine").drop("reasons").select(*fact.columns)
    assert rows_of(clean.select(*fact.columns).union(whole)) == rows_of(fact.distinct())


def test_dedup_is_idempotent(spark, source, scratch):
    once = quality.fact_line_dedup(spark, source, f"{scratch}/once")
    twice = quality.dedup_lines(once)
    assert once.count() == twice.count() == once.select("market_fact_id").distinct().count()


def test_enriched_table_partitions_and_dynamic_overwrite(spark, source, scratch):
    table = quality.enriched_line_table(spark, source, scratch)
    assert rows_of(table) == sql_rows(duck_connection(source), quality.ENRICHED_LINE_TABLE_SQL)
    months = [p for p in os.listdir(scratch) if p.startswith("order_month=")]
    assert "order_month=__HIVE_DEFAULT_PARTITION__" in months
    before = table.count()
    quality.enriched_line_table(spark, source, scratch)
    assert spark.read.parquet(scratch).count() == before


def test_verified_binding_accepts_wider_stored_types(spark, source, scratch):
    from martlens.plans import kpis
    from martlens.sources.star import load_star

    wide = f"{scratch}/wide"
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == FACT:
            df = df.withColumn("order_quantity", F.col("order_quantity").cast("smallint"))
        df.write.parquet(f"{wide}/{name}.parquet")
    got = kpis.kpi_summary(load_star(spark, wide, verify=True)).collect()
    assert got == kpis.kpi_summary(load_star(spark, source)).collect()


def test_conformed_star_keeps_every_line_once(spark, source, scratch):
    lines = conformed.conformed_star(spark, source, f"{scratch}/once")
    customer = ["customer_name", "city", "state", "customer_segment"]
    assert rows_of(lines.drop(*customer)) == sql_rows(duck_connection(source), conformed.CONFORMED_STAR_SQL)
    versions = lines.where("cust_id IS NOT NULL").select("cust_id", *customer).distinct()
    assert versions.count() == versions.select("cust_id").distinct().count()
    tidy = [F.upper(F.trim(c)).alias(c) for c in customer[1:]]
    stored = quality.read_raw(spark, source)["cust_dimen"].select("cust_id", "customer_name", *tidy)
    unknown = versions.exceptAll(stored.distinct())
    assert unknown.where("coalesce(customer_name, city, state, customer_segment) IS NOT NULL").count() == 0

    again = conformed.conformed_star(spark, f"{scratch}/once", f"{scratch}/again")
    assert rows_of(again) == rows_of(lines)
    for name in TABLES:
        first, second = (spark.read.parquet(f"{scratch}/{run}/{name}.parquet") for run in ("once", "again"))
        assert rows_of(first) == rows_of(second)


def test_unknown_keys_of_all_dimensions_take_one_pass_over_the_lines(spark):
    star = edge_star(spark)
    passed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    lines = [("a", 1, 1, 1, 1), ("b", 1, 1, 70, None), ("c", 80, 1, 1, 90), ("c", 80, 1, 1, 90), ("d", None, None, None, None)]
    fact = spark.createDataFrame(lines, "market_fact_id string, ord_id long, prod_id long, ship_id long, cust_id long")
    tables = {name: star.table(name) for name in TABLES}
    tables["prod_dimen"] = tables["prod_dimen"].limit(0)
    found = quality.unknown_keys(fact.mapInArrow(counted, fact.schema), tables)
    assert {name: rows_of(keys) for name, keys in found.items()} == {
        "orders_dimen": [(80,)], "cust_dimen": [(90,)], "prod_dimen": [(1,)], "shipping_dimen": [(70,)],
    }
    assert [keys.columns for keys in found.values()] == [["ord_id"], ["cust_id"], ["prod_id"], ["ship_id"]]
    assert passed.value == len(lines)


def _written(star, folder):
    for name in TABLES:
        star.table(name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_conformed_star_notices_lines_lost_in_the_join(spark, scratch, monkeypatch):
    source = _written(edge_star(spark), f"{scratch}/in")
    joined = conformed._joined
    monkeypatch.setattr(conformed, "_joined", lambda tables: joined(tables).where("ord_id > 1"))
    with pytest.raises(conformed.LostLines):
        conformed.conformed_star(spark, source, f"{scratch}/out")


def test_conformed_star_without_lines(spark, scratch):
    star = edge_star(spark)
    source = _written(star.with_fact(star.fact.limit(0)), f"{scratch}/in")
    lines = conformed.conformed_star(spark, source, f"{scratch}/out")
    assert lines.count() == 0 and lines.columns == list(conformed.CONFORMED_COLUMNS)
