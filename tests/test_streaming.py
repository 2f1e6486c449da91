import os

from builders import VISIT_DDL, allocation, frames, inventory, visit

from supplysentry.operators import expiry as ex
from supplysentry.operators import shortfall as sf
from supplysentry.operators import visits as vo
from supplysentry.streaming import expiry as sx
from supplysentry.streaming import visits as sv

AS_OF = "2025-11-13T08:00:00"


def visit_rows():
    rows = []
    for k in range(60):
        trial = ["CT-1", "CT-2", None][k % 3]
        rows.append(visit(trial, f"P{k % 7}" if k % 11 else None, f"2025-{8 + k % 5:02d}-{1 + k % 27:02d}"))
    rows += rows[:5]  # exact repeats
    rows.append(visit("CT-1", "P1", "2023-01-05"))  # a very late row, arriving last
    return rows


def write_parts(spark, folder, rows, ddl, parts):
    size = -(-len(rows) // parts)
    for p in range(parts):
        chunk = rows[p * size : (p + 1) * size]
        spark.createDataFrame(chunk, ddl).coalesce(1).write.parquet(os.path.join(folder, f"part{p:02d}"))
    return [os.path.join(folder, f"part{p:02d}") for p in range(parts)]


def stream_of(spark, landing, ddl):
    schema = spark.createDataFrame([], ddl).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(landing)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_consumption_stream_in_batches_with_restart(spark, workdir):
    rows = visit_rows()
    landing, root = os.path.join(workdir, "landing"), os.path.join(workdir, "job")
    write_parts(spark, landing, rows[:40], VISIT_DDL, 3)
    sv.run_consumption_stream(spark, stream_of(spark, landing, VISIT_DDL), root, AS_OF)
    # restart on the same checkpoint after more rows arrived
    write_parts(spark, os.path.join(landing, "more"), rows[40:], VISIT_DDL, 2)
    table = sv.run_consumption_stream(spark, stream_of(spark, landing, VISIT_DDL), root, AS_OF)
    v = spark.createDataFrame(rows, VISIT_DDL)
    expected = sf.visit_consumption(v, AS_OF).select("trial_alias", "total_patients", "total_visits", "active_months", "visits_per_month")
    assert same(table.current().select(*expected.columns), expected)
    # a third start with nothing new changes nothing
    again = sv.run_consumption_stream(spark, stream_of(spark, landing, VISIT_DDL), root, AS_OF)
    assert same(again.current().select(*expected.columns), expected)


def test_replayed_batch_is_not_counted_twice(spark, workdir):
    rows = visit_rows()
    table = sv.VersionedTable(spark, os.path.join(workdir, "t"), ["trial_alias"], sv.CONSUMPTION_SCHEMA)
    batch = sv.consumption_events(spark.createDataFrame(rows, VISIT_DDL), AS_OF).dropDuplicates(["trial_alias", "kind", "key"])
    sv.upsert_consumption(table, batch, 0)
    first = table.current().collect()
    sv.upsert_consumption(table, batch, 0)
    assert sorted(first, key=repr) == sorted(table.current().collect(), key=repr)


def test_monthly_stream_includes_late_rows(spark, workdir):
    rows = visit_rows()
    landing = os.path.join(workdir, "landing")
    write_parts(spark, landing, rows, VISIT_DDL, 4)
    table = sv.run_monthly_stream(spark, stream_of(spark, landing, VISIT_DDL), os.path.join(workdir, "job"))
    expected = vo.monthly_visit_counts(spark.createDataFrame(rows, VISIT_DDL))
    assert same(table.current().select(*expected.columns), expected)
    assert table.current().where("month = '2023-01'").count() == 1


def test_shortfall_stream_matches_batch(spark, workdir):
    rows = visit_rows()
    inv = [inventory("L", "x", qty=q, trial=t, warehouse=w) for q, t, w in [(3.0, "CT-1", "A"), (50.0, "CT-2", "B"), (4.0, None, "C"), (9.0, "CT-9", "D")]]
    _, i, _ = frames(spark, inventories=inv)
    landing = os.path.join(workdir, "landing")
    write_parts(spark, landing, rows, VISIT_DDL, 3)
    table = sv.run_shortfall_stream(spark, stream_of(spark, landing, VISIT_DDL), i, os.path.join(workdir, "job"), AS_OF)
    expected = sf.shortfall_predictions(spark.createDataFrame(rows, VISIT_DDL), i, AS_OF)
    assert same(table.current().select(*expected.columns), expected)


def test_expiry_stream_exactly_once_across_restart(spark, workdir):
    from builders import ALLOCATION_DDL

    allocs = [allocation(f"LOT-{k % 4}", order=f"DO-{k}") for k in range(20)] + [allocation("LOT-1", order="DO-1")]
    inv = [inventory(f"LOT-{k}", f"2025-12-{k + 1:02d}") for k in range(4)]
    _, i, _ = frames(spark, inventories=inv)
    landing, root = os.path.join(workdir, "landing"), os.path.join(workdir, "job")
    write_parts(spark, landing, allocs[:10], ALLOCATION_DDL, 2)
    sx.run_expiry_stream(spark, stream_of(spark, landing, ALLOCATION_DDL), i, root, AS_OF)
    write_parts(spark, os.path.join(landing, "more"), allocs[10:], ALLOCATION_DDL, 2)
    out = sx.run_expiry_stream(spark, stream_of(spark, landing, ALLOCATION_DDL), i, root, AS_OF)
    a, _, _ = frames(spark, allocs)
    assert same(out, ex.expiry_alerts(a, i, AS_OF))


def test_unfinished_static_copy_is_left_alone(spark, workdir):
    folder = os.path.join(workdir, "static")
    partial = os.path.join(folder, "stock-unfinished")
    os.makedirs(partial)
    open(os.path.join(partial, "part-0.parquet"), "wb").close()  # made up: a write cut off before its marker
    df = spark.createDataFrame([(1,), (2,)], "k int")
    first = sx.stored_once(spark, df, folder, "stock")
    assert first.count() == 2 and os.path.exists(partial)
    again = sx.stored_once(spark, spark.createDataFrame([(9,)], "k int"), folder, "stock")
    assert sorted(r.k for r in again.collect()) == [1, 2]
