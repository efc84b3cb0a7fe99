"""File sources and the append-only store.

The CSV and JSON lines written here are made up for the tests.
"""

import os
import tempfile

from perilstack.plans.store import Store
from perilstack.schemas import CUSTOMERS, ENDORSEMENTS, PAYMENTS
from perilstack.sources.landing import load_entity
from perilstack.sources.snapshots import read_files


def test_read_csv_and_json_files(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    with open(os.path.join(folder, "customers_20990101_000.csv"), "w") as f:
        f.write("customer_id,customer_name,state,industry\n1,\"Acme, Inc\",IL,Retail\n2,Bad,Texas,Energy\n3,,NULL,\n")
    with open(os.path.join(folder, "endorsements_20990101_000.json"), "w") as f:
        f.write('[\n{"endorsement_id": 7, "policy_id": 1, "endorsement_amount": "12.345"},\n{"endorsement_id": "x"}\n]\n')
    cust = read_files(spark, [os.path.join(folder, "customers_20990101_000.csv")], CUSTOMERS).collect()
    assert sorted((r["customer_id"], r["customer_name"]) for r in cust) == [(1, "Acme, Inc"), (3, None)]
    ends = read_files(spark, [os.path.join(folder, "endorsements_20990101_000.json")], ENDORSEMENTS).collect()
    assert [(r["endorsement_id"], str(r["endorsement_amount"])) for r in ends] == [(7, "12.35")]


def test_files_as_delivered_with_long_and_odd_fields(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    long_name = "x, " * 40_000
    customers = os.path.join(folder, "customers.csv")
    with open(customers, "w") as f:
        f.write(f'customer_id,customer_name,state,industry\n1,"{long_name}",IL,Retail\n2,Plain,TX,Energy\n')
    rows = read_files(spark, [customers], CUSTOMERS).collect()
    assert {r["customer_id"]: len(r["customer_name"]) for r in rows} == {1: len(long_name), 2: 5}

    objects = '{"endorsement_id": 7, "note": "a", "note": "b"}', '{"endorsement_id": 8, "agent": {"n": 1, "n": 2}}'
    for k, text in enumerate((f"[{objects[0]},{objects[1]}]", f"[{objects[0]},\n{objects[1]}]", "[\n" + ",\n".join(objects).replace(", ", ",\n") + "\n]\n")):
        os.mkdir(os.path.join(folder, str(k)))
        path = os.path.join(folder, str(k), "endorsements.json")
        with open(path, "w") as f:
            f.write(text)
        assert sorted(r["endorsement_id"] for r in read_files(spark, [path], ENDORSEMENTS).collect()) == [7, 8]


def test_values_with_a_line_break_at_the_end_are_rejected(spark):
    lines = [("payments.csv", 2, "1,5,2025-01-02,12.00\r"), ("payments.csv", 3, "2,5,2025-01-02,12.00"), ("payments.csv", 4, '"3\n",5,2025-01-02,1')]
    loaded = load_entity(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"), PAYMENTS)
    assert [r["payment_id"] for r in loaded.collect()] == [2]


def test_store_sees_only_committed_latest_attempts(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = Store(spark, root)
    schema = "k bigint"
    store.write("history", "t", "20990101", spark.createDataFrame([(1,), (2,)], schema))
    store.write("history", "t", "20990102", spark.createDataFrame([(3,)], schema))
    store.write("history", "t", "20990102", spark.createDataFrame([(4,)], schema))  # a rerun of the same batch
    os.makedirs(os.path.join(root, "history", "t", "20990103~99999999999999999999"))  # an attempt that never committed
    assert sorted(r["k"] for r in store.read_all("history", "t", schema).collect()) == [1, 2, 4]
    assert sorted(r["k"] for r in store.read_all("history", "t", schema, before="20990102").collect()) == [1, 2]
    assert [r["k"] for r in store.read_latest("history", "t", schema).collect()] == [4]
    assert store.batches("history", "t") == ["20990101", "20990102"]
    store.mark("run", "done")
    store.mark("run", "done")
    assert store.marks("run") == ["done"]


def test_null_safe_change_detection(spark):
    from perilstack.operators.history import new_versions

    hist_schema = CUSTOMERS.history_schema()
    snap = spark.createDataFrame([(1, "Acme", None, "Retail"), (2, "Birch", "TX", "Energy")], CUSTOMERS.raw_schema())
    first = new_versions(spark.createDataFrame([], hist_schema), snap, CUSTOMERS, "2099-01-01 01:00:00")
    first = spark.createDataFrame(first.collect(), hist_schema)
    again = new_versions(first, snap, CUSTOMERS, "2099-01-02 01:00:00")
    assert sorted(r["customer_id"] for r in again.collect()) == [1]  # a null equals nothing
    assert new_versions(first, snap, CUSTOMERS, "2099-01-02 01:00:00", null_safe=True).count() == 0


def test_nightly_run_checks_integrity_and_reads_marts_back(spark, small_dir):
    import datetime as dt

    from perilstack.plans.nightly import NightlyJob
    from perilstack.schemas import ENTITIES
    from perilstack.sources.landing import load_entity
    from perilstack.sources.snapshots import read_landing

    lines = read_landing(spark, small_dir)
    job = NightlyJob(spark, Store(spark, tempfile.mkdtemp(prefix="nightly-")))
    night = dt.date(2099, 1, 1)
    raw = {e.name: load_entity(lines, e) for e in ENTITIES}
    job.run(raw, night, dt.datetime(2099, 1, 1, 1), night, check_integrity=True)
    sizes = {r["table_name"]: r["rows"] for r in job.table_sizes().collect()}
    assert sizes["raw_customers"] == load_entity(lines, ENTITIES[0]).count()
    assert job.mart("loss_ratio_by_policy_type").count() == sizes["loss_ratio_by_policy_type"] > 0


def test_endorsement_arrays_load_in_any_layout(spark):
    from perilstack.sources.landing import load_entity
    from perilstack.sources.snapshots import split_arrays
    from perilstack.schemas import BY_NAME

    # Made-up files, some of them broken on purpose.
    files = {
        "a/endorsements.json": '[{"endorsement_id":1,"note":"x","note":"y"},{"endorsement_id":100.0},7,"{}",{"endorsement_id":2}]',
        "b/endorsements.json": '[\n{\n"endorsement_id": "3",\n"agent": {"id": 1, "id": 2}\n},\n{"endorsement_id":4,"endorsement_id":5}\n]\n',
        "c/endorsements.json": '[{"endorsement_id":6}',
        "d/endorsements.json": '[{"endorsement_id":7}] [{"endorsement_id":8}]',
        "e/endorsements.json": "[]",
        "f/endorsements.json": '{"endorsement_id":9}',
    }
    objects = split_arrays(spark.createDataFrame(list(files.items()), "file_name string, value string"))
    got = load_entity(objects, BY_NAME["endorsements"])
    assert sorted(r["endorsement_id"] for r in got.collect()) == [1, 2, 3, 5]


def test_customers_are_curated_from_their_snapshots_alone(spark, small_dir):
    from perilstack.queries import curation

    alone = tempfile.mkdtemp(prefix="customers-")
    spark.read.parquet(f"{small_dir}/customer_snapshots.parquet").write.parquet(f"{alone}/customer_snapshots.parquet")
    want = curation.transform_customers(spark, small_dir)
    got = curation.transform_customers(spark, alone)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
