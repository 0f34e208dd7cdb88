"""Late files, redeliveries and stops at the worst moment lose no rows."""

from __future__ import annotations

import os

import pytest

from eventyard.plans import dimensions, ingest
from eventyard.schemas import DIM_USER
from eventyard.sources.warehouse import Warehouse
from tests.test_warehouse import _manifest, element, write_file

DAY = "2024-03-01"


def test_late_files_and_redeliveries_join_their_day(spark, scratch):
    files, root = os.path.join(scratch, "files"), os.path.join(scratch, "wh")
    os.makedirs(files)
    manifest = _manifest(spark, [(f"{DAY}_a-00.json", 2), (f"{DAY}_b-00.json", 2)])
    load = lambda name: {r.batch_date: r for r in ingest.ingest_files(spark, f"{files}/{name}", manifest, root, resume=True).collect()}[DAY]
    write_file(files, f"{DAY}_b-00.json", [element("x", f"{DAY} 10:00:00.00"), element(None, f"{DAY} 10:00:00.00")])
    assert load("*.json").status == "rejected"  # file a is announced, but not there
    write_file(files, f"{DAY}_b-00-resend.json", [element("x", f"{DAY} 12:00:00.00"), element(None, f"{DAY} 10:00:00.00")])
    assert load("*resend.json").loaded_rows == 1
    write_file(files, f"{DAY}_a-00.json", [element("x", f"{DAY} 09:00:00.00"), element("y", f"{DAY} 09:00:00.00")])
    last = load("*.json")
    assert (last.files, last.received_rows, last.quarantined_rows, last.loaded_rows) == (3, 6, 2, 2)
    staged = [r for run in os.listdir(f"{root}/staging") for r in ingest.read_staged(Warehouse(spark, root), run).collect()]
    facts = {r.id: r.time_stamp.hour for r in [*staged, *Warehouse(spark, root).read_facts().collect()]}
    assert facts == {"x": 12, "y": 9}  # the older file that came late did not win
    assert spark.read.parquet(f"{root}/quarantine/events").select("file_name").distinct().count() == 2


def test_resume_skips_only_files_of_settled_days(spark, scratch):
    files, root = os.path.join(scratch, "files"), os.path.join(scratch, "wh")
    os.makedirs(files)
    manifest = _manifest(spark, [(f"{DAY}_a-00.json", 1)])
    write_file(files, f"{DAY}_a-00.json", [element("x", f"{DAY} 10:00:00.00")])
    assert ingest.ingest_files(spark, f"{files}/*.json", manifest, root, resume=True).first().status == "published"
    wh = Warehouse(spark, root)
    before = wh.read_facts().first().elt_created_at
    ingest.ingest_files(spark, f"{files}/*.json", manifest, root, resume=True)
    assert wh.read_facts().first().elt_created_at == before
    write_file(files, f"{DAY}_a-00-resend.json", [element("x", f"{DAY} 12:00:00.00")])
    assert ingest.ingest_files(spark, f"{files}/*.json", manifest, root, resume=True).first().files == 2
    assert wh.read_facts().first().time_stamp.hour == 12


def test_user_dimension_survives_a_stop_and_repeated_feeds(spark, small_dir, scratch):
    wh = Warehouse(spark, scratch)
    first = dimensions.apply_user_scd2_changes(spark, small_dir, root=scratch)
    rows, set_aside = first.count(), spark.read.parquet(f"{scratch}/quarantine/profile_changes").count()
    path = wh.table_path(dimensions.USER_DIMENSION)
    wh.replace_table(wh.read(path, DIM_USER), wh.staging_path("stopped", dimensions.USER_DIMENSION))
    wh.remove_path(path)  # stopped between delete and move
    changes = spark.read.parquet(f"{small_dir}/profile_changes.parquet")
    assert dimensions.apply_to_warehouse(wh, changes).count() == rows
    assert spark.read.parquet(f"{scratch}/quarantine/profile_changes").count() == set_aside


def test_corrected_files_replace_what_they_had_landed(spark, scratch):
    files, root = os.path.join(scratch, "files"), os.path.join(scratch, "wh")
    os.makedirs(files)
    good, bad = element("x", f"{DAY} 10:00:00.00"), element(None, f"{DAY} 10:00:00.00")
    load = lambda declared: ingest.ingest_files(spark, files, _manifest(spark, [(f"{DAY}_a.json", declared)]), root).first()
    write_file(files, f"{DAY}_a.json", [good, bad])
    assert load(2).quarantined_rows == 1
    write_file(files, f"{DAY}_a.json", [good])
    fixed = load(1)
    assert (fixed.received_rows, fixed.quarantined_rows, fixed.loaded_rows, fixed.expected_rows, fixed.status) == (1, 0, 1, 1, "published")
    write_file(files, f"{DAY}_a.json", [bad])
    assert (load(1).received_rows, ingest.landed_facts(Warehouse(spark, root), [DAY]).count()) == (1, 0)


def test_files_of_a_day_share_its_stored_files(spark, scratch):
    files, root = os.path.join(scratch, "files"), os.path.join(scratch, "wh")
    os.makedirs(files)
    names = [f"{DAY}_{i:02d}.json" for i in range(20)]
    for name in names:
        write_file(files, name, [element(name, f"{DAY} 10:00:00.00"), element(None, f"{DAY} 10:00:00.00")])
    manifest = _manifest(spark, [(name, 2) for name in names])
    ingest.ingest_files(spark, files, manifest, root)
    for path in ("landing/events", "quarantine/events"):
        assert len(spark.read.parquet(f"{root}/{path}").inputFiles()) < 5
    write_file(files, names[0], [element("new", f"{DAY} 10:00:00.00")])
    ingest.ingest_files(spark, f"{files}/{names[0]}", manifest, root)
    landed = {r.id for r in ingest.landed_facts(Warehouse(spark, root), [DAY]).collect()}
    assert landed == {"new", *names[1:]}
    assert spark.read.parquet(f"{root}/quarantine/events").count() == 19


def test_plain_landing_and_ingest_share_a_root(spark, scratch):
    files, root = os.path.join(scratch, "files"), os.path.join(scratch, "wh")
    os.makedirs(files)
    write_file(files, f"{DAY}_a.json", [element("x", f"{DAY} 10:00:00.00"), element("y", "2024-02-29 10:00:00.00")])
    assert ingest.land_raw_files(spark, files, root).count() == 2
    outcome = ingest.ingest_files(spark, files, _manifest(spark, [(f"{DAY}_a.json", 2)]), root).first()
    assert (outcome.received_rows, outcome.quarantined_rows, outcome.loaded_rows, outcome.status) == (2, 1, 1, "published")


def test_placeholders_survive_an_install_that_was_stopped_before(spark, small_dir, scratch):
    wh = Warehouse(spark, scratch)
    dimensions.roll_over_school_year(spark, small_dir, root=scratch)
    path = wh.table_path(dimensions.USER_DIMENSION)
    wh.replace_table(wh.read(path, DIM_USER), wh.staging_path("stopped", dimensions.USER_DIMENSION))
    added = dimensions.add_missing_dimension_rows(spark, small_dir, root=scratch).where("dimension = 'user'").count()
    rows = wh.read(path, DIM_USER).count()
    assert added and dimensions.roll_over_school_year(spark, small_dir, root=scratch).count() == rows


def test_changes_applied_before_a_stop_are_not_set_aside_later(spark, small_dir, scratch, monkeypatch):
    wh, install = Warehouse(spark, scratch), Warehouse.install_staged
    changes = spark.read.parquet(f"{small_dir}/profile_changes.parquet")

    def stops(self, run_id, name, schema):
        raise KeyboardInterrupt

    monkeypatch.setattr(Warehouse, "install_staged", stops)
    with pytest.raises(KeyboardInterrupt):
        dimensions.apply_user_scd2_changes(spark, small_dir, root=scratch)
    monkeypatch.setattr(Warehouse, "install_staged", install)
    set_aside = spark.read.parquet(f"{scratch}/quarantine/profile_changes").count()
    dimensions.apply_to_warehouse(wh, changes)
    assert spark.read.parquet(f"{scratch}/quarantine/profile_changes").count() == set_aside


def test_delivered_files_are_parsed_once(spark, scratch, monkeypatch):
    files, root = os.path.join(scratch, "files"), os.path.join(scratch, "wh")
    os.makedirs(files)
    write_file(files, f"{DAY}_a.json", [element("x", f"{DAY} 10:00:00.00")])
    load = ingest.ingest_delivered

    def without_files(*args, **options):
        os.remove(f"{files}/{DAY}_a.json")
        return load(*args, **options)

    monkeypatch.setattr(ingest, "ingest_delivered", without_files)
    assert ingest.ingest_files(spark, files, _manifest(spark, [(f"{DAY}_a.json", 1)]), root).first().status == "published"
    assert os.listdir(f"{root}/parsed") == []
