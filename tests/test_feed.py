"""Feed parsing, quarantine, upsert order and the streaming upsert on hand-made lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from retentia.operators.clean import clean_accounts
from retentia.operators.merge import extract_states, feed_states, upsert, visible
from retentia.schema import DOMAINS, FEED_LINE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from retentia.sources.feed import HEADER_LINE, feed_quarantine, ingest_feed_files
from retentia.streaming.feed_upsert import apply_batch, read_quarantine, read_table, start_feed_upsert

T0 = dt.datetime(2024, 5, 1, 8, 0, 0)


def fields(key, tenure="5", churn="No", payment="Electronic check"):
    """21 made-up account fields."""
    return [key, "Male", "0", "No", "No", tenure, "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
            "Month-to-month", "Yes", payment, "40.00", "200.00", churn]


def line_rows(file_name, received, lines, start_id=0):
    return [(start_id + i, file_name, i + 1, text, received) for i, text in enumerate(lines)]


def test_parsing_and_quarantine(spark):
    good = ",".join(fields("1111-AAAAA"))
    quoted = ",".join(fields("2222-BBBBB", payment='"Credit card (automatic)"')).replace("Male", '"Male"', 1)
    with_comma = ",".join(fields("3333-CCCCC")[:20] + ['"No,really"'])
    lines = [
        "\ufeff" + HEADER_LINE + "\r",
        good + "\r",
        quoted,
        "",
        HEADER_LINE,
        ",".join(fields("4444-DDDDD")[:14]),  # cut off after 14 fields
        with_comma,
        good + ",extra",
        ",".join(fields("5555-EEEEE", churn='"No\r"')),
        good + "\r",  # the same line again, elsewhere in the file
    ]
    df = spark.createDataFrame(line_rows("accounts_1.csv", T0, lines), FEED_LINE_SCHEMA)
    rows = {r["line_no"]: r for r in ingest_feed_files(df).collect()}
    assert sorted(rows) == [2, 3, 7, 9, 10]
    assert rows[3]["gender"] == "Male" and rows[3]["PaymentMethod"] == "Credit card (automatic)"
    assert rows[7]["Churn"] == "No,really"
    assert rows[9]["Churn"] == "No\r"
    assert rows[2]["customerID"] == "1111-AAAAA" and rows[10]["customerID"] == "1111-AAAAA"
    assert [c for c in ingest_feed_files(df).columns[3:]] == RAW_COLUMNS
    bad = {r["line_no"]: r for r in feed_quarantine(df).collect()}
    assert {k: v["field_count"] for k, v in bad.items()} == {6: 14, 8: 22}
    assert bad[8]["line"] == good + ",extra"


def test_empty_fields_stay_empty_strings(spark):
    parts = fields("6666-FFFFF")
    parts[4] = ""
    df = spark.createDataFrame(line_rows("f.csv", T0, [",".join(parts)]), FEED_LINE_SCHEMA)
    assert ingest_feed_files(df).first()["Dependents"] == ""


def _extract(spark, rows):
    out = []
    for key, tenure, extracted in rows:
        f = fields(key, tenure=tenure)
        out.append(tuple(f) + (extracted, extracted + dt.timedelta(minutes=5)))
    return spark.createDataFrame(out, RAW_SCHEMA)


def test_upsert_order_rules(spark):
    extract = _extract(spark, [("A", "1", T0), ("B", "1", T0 + dt.timedelta(days=5)), ("C", "1", T0)])
    feed_lines = line_rows("accounts_a.csv", T0, [",".join(fields("A", tenure="2"))])
    feed_lines += line_rows("accounts_b.csv", T0 + dt.timedelta(days=1), [",".join(fields("B", tenure="3"))], 10)
    feed_lines += line_rows("accounts_c.csv", T0 + dt.timedelta(days=2), [",".join(fields("D", tenure="4")), ",".join(fields("D", tenure="5"))], 20)
    feed_lines += line_rows("accounts_d.csv", T0 + dt.timedelta(days=2), [",".join(fields("D", tenure="6"))], 30)
    feed_df = spark.createDataFrame(feed_lines, FEED_LINE_SCHEMA)
    merged = visible(upsert(extract_states(extract), feed_states(ingest_feed_files(feed_df))))
    out = {r["customerID"]: r for r in merged.collect()}
    assert (out["A"]["tenure"], out["A"]["source"]) == (2, "feed")  # equal time: feed beats extract
    assert (out["B"]["tenure"], out["B"]["source"]) == (1, "extract")  # the later extract state wins
    assert (out["C"]["tenure"], out["C"]["source"]) == (1, "extract")
    assert (out["D"]["tenure"], out["D"]["source"]) == (6, "feed")  # later file name wins at equal time
    # Applying the same files again changes nothing; splitting them changes nothing.
    again = visible(upsert(upsert(extract_states(extract), feed_states(ingest_feed_files(feed_df))), feed_states(ingest_feed_files(feed_df))))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    first, second = feed_df.filter(F.col("file_name") <= "accounts_b.csv"), feed_df.filter(F.col("file_name") > "accounts_b.csv")
    split = visible(upsert(upsert(extract_states(extract), feed_states(ingest_feed_files(second))), feed_states(ingest_feed_files(first))))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, merged.collect()))
    # Without feed rows the merged table equals the clean accounts.
    plain = visible(extract_states(extract)).drop("source")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, clean_accounts(extract).collect()))


@pytest.mark.parametrize("compact_every", [0, 1, 2])
def test_stream_upsert_equals_batch_merge_and_survives_restart(spark, scratch, compact_every):
    extract = _extract(spark, [("A", "1", T0), ("B", "1", T0)])
    files = [
        ("accounts_1.csv", T0 + dt.timedelta(days=1), [HEADER_LINE, ",".join(fields("A", tenure="2")), "a,b"]),
        ("accounts_2.csv", T0 + dt.timedelta(days=2), [HEADER_LINE, ",".join(fields("C", tenure="9"))]),
        ("accounts_3.csv", T0 + dt.timedelta(days=3), [",".join(fields("A", tenure="3")), ",".join(fields("B", tenure="4"))]),
    ]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    all_rows = []
    for i, (name, received, lines) in enumerate(files):
        rows = line_rows(name, received, lines, i * 100)
        all_rows += rows
        if i < 2:
            spark.createDataFrame(rows, FEED_LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"batch-{i}"))
    args = dict(
        feed_dir=os.path.join(landing, "*"),
        base_states=extract_states(extract),
        table_root=os.path.join(scratch, "accounts"),
        quarantine_root=os.path.join(scratch, "quarantine"),
        checkpoint_dir=os.path.join(scratch, "checkpoint"),
        files_per_trigger=1,
        compact_every=compact_every,
    )
    start_feed_upsert(spark, **args).awaitTermination()
    assert {r["customerID"]: r["tenure"] for r in read_table(spark, args["table_root"]).collect()} == {"A": 2, "B": 1, "C": 9}
    # A restarted query picks up only the file that arrived since.
    spark.createDataFrame(line_rows(*files[2], 200), FEED_LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "batch-2"))
    start_feed_upsert(spark, **args).awaitTermination()
    streamed = read_table(spark, args["table_root"])
    batch = visible(upsert(extract_states(extract), feed_states(ingest_feed_files(spark.createDataFrame(all_rows, FEED_LINE_SCHEMA)))))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    quarantined = read_quarantine(spark, args["quarantine_root"]).collect()
    assert [(r["file_name"], r["field_count"]) for r in quarantined] == [("accounts_1.csv", 2)]
    # Each batch stored only its own accounts; compaction wrote a base every compact_every batches.
    changes = {
        name: spark.read.parquet(os.path.join(args["table_root"], "changes", name, "*")).count()
        for name in sorted(os.listdir(os.path.join(args["table_root"], "changes")))
    }
    assert list(changes.values()) == [1, 1, 2]
    bases = sorted(n for n in os.listdir(args["table_root"]) if n.startswith("base=") and n != "base=start")
    assert bases == [f"base={i:012d}" for i in range(3) if compact_every and (i + 1) % compact_every == 0]
    # A batch that is run again after a stop changes nothing that readers see.
    apply_batch(spark, spark.createDataFrame(line_rows(*files[0], 0), FEED_LINE_SCHEMA), 0, args["table_root"], args["quarantine_root"], compact_every)
    assert sorted(map(tuple, read_table(spark, args["table_root"]).collect())) == sorted(map(tuple, batch.collect()))
    assert read_quarantine(spark, args["quarantine_root"]).count() == 1


def test_one_pass_merge_equals_incremental_upsert(spark):
    from retentia.operators.merge import merged_states

    extract = _extract(spark, [("A", "1", T0), ("B", "1", T0 + dt.timedelta(days=5))])
    lines = line_rows("accounts_a.csv", T0, [",".join(fields("A", tenure="2")), ",".join(fields("E", tenure="7"))])
    rows = ingest_feed_files(spark.createDataFrame(lines, FEED_LINE_SCHEMA))
    one_pass = visible(merged_states(extract, rows))
    stepwise = visible(upsert(extract_states(extract), feed_states(rows)))
    assert sorted(map(tuple, one_pass.collect())) == sorted(map(tuple, stepwise.collect()))


def test_upsert_keeps_every_stored_label(spark):
    extract = _extract(spark, [("A", "1", T0), ("B", "1", T0)])
    rows = []
    for i in range(max(map(len, DOMAINS.values())) + 1):  # the last has no label at all
        labels = {c: values[i] if i < len(values) else None for c, values in DOMAINS.items()}
        derived = {"Churn_Binary": {"Yes": 1, "No": 0}.get(labels["Churn"]), "tenure_band": "Unknown", "source": "extract"}
        rows.append({"customerID": f"L{i}", **labels, **derived, "_source_rank": 0, "extracted_at": T0, "_loaded_at": T0})
    stored = extract_states(extract)
    labelled = spark.createDataFrame([tuple(r.get(c) for c in stored.columns) for r in rows], stored.schema)
    after = upsert(stored, labelled)
    assert after.columns == stored.columns
    assert sorted(map(str, after.collect())) == sorted(map(str, stored.unionByName(labelled).collect()))
    # Text columns are sorted and shuffled as one number.
    plan = after._jdf.queryExecution().executedPlan().toString()
    assert "labels" in plan[plan.index("Exchange") :]
