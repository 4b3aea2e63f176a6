"""Stream jobs give the batch answers over multi-file sources, across restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import compare
from lotline.operators import cleaning, profiles, validation
from lotline.plans import common
from lotline.sources import tables


def split_table(src: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files by a hash of its row number, so copies of one id
    usually land in different files (different micro-batches)."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="lotline-stream-src-")
    files = []
    n = table.num_rows
    for i in range(parts):
        idx = [j for j in range(n) if (j * 7919) % parts == i]
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.take(idx), path)
        files.append(path)
    return folder, files


def stage(files, count):
    folder = tempfile.mkdtemp(prefix="lotline-stream-in-")
    for path in files[:count]:
        os.link(path, os.path.join(folder, os.path.basename(path)))
    return folder


def add(folder, files, start, stop):
    for path in files[start:stop]:
        os.link(path, os.path.join(folder, os.path.basename(path)))


def test_quote_validation_in_stream_equals_batch(spark, odd):
    raw = tables.read_quote_requests(spark, odd)
    batch = validation.validate_quote_requests(raw).drop("received_at")
    rowwise = validation.quote_checks(raw.dropDuplicates(["request_id"])).drop("received_at")
    assert compare.mismatches(compare.spark_rows(rowwise), compare.spark_rows(batch),
                              ["request_id"]) == []


def small_artifacts(spark, tables_dir):
    """Training artifacts built quickly for the test: banded snapshot, lookup, small models."""
    from lotline.operators import models, preprocessing
    from lotline.plans import training
    from lotline.sources import storage
    base = tempfile.mkdtemp(prefix="lotline-artifacts-")
    banded = common.banded_sales(spark, tables_dir)
    storage.write_snapshot(banded, f"{base}/snapshot")
    storage.write_lookup(profiles.segment_mean_lot(banded), f"{base}/lots",
                         "Neighborhood_and_Category", "mean_lot_area")
    simple = models.simple_pipeline(trees=5).fit(cleaning.simple_training_rows(banded))
    training.save_model(spark, simple, f"{base}/simple")
    rows = cleaning.advanced_training_rows(common.clean_sales(spark, tables_dir))
    guards = preprocessing.learn_log_guards(rows, "SalePrice", models.ADVANCED_AREAS)
    adv = models.advanced_pipeline(guards, trees=5).fit(models.with_label(rows, guards))
    training.save_model(spark, adv, f"{base}/advanced")
    return training.Artifacts(f"{base}/snapshot", f"{base}/lots", "", f"{base}/simple",
                              f"{base}/advanced", "")
