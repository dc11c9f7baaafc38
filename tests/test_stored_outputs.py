"""Jobs that store their results: names, empty outputs and reruns into one place."""

import os

from conftest import bag, data_dir
from tessera.plans import business, spatial


def test_fragment_tables_are_read_by_name(spark, scratch_dir):
    for _ in range(2):
        sizes = spatial.write_spatial_fragments(spark, data_dir(), out=scratch_dir).collect()
    assert {r.table_name: spark.table(r.table_name).count() for r in sizes} == {r.table_name: r.row_count for r in sizes}
    assert len(sizes) == 8


def test_every_search_has_an_output_and_a_rerun_replaces_it(spark, scratch_dir):
    first = bag(business.business_by_city_batch(spark, data_dir(), out=scratch_dir).collect())
    assert bag(business.business_by_city_batch(spark, data_dir(), out=scratch_dir).collect()) == first
    folders = {f for f in os.listdir(f"{scratch_dir}/lines") if f.startswith("search_index=")}
    assert folders == {f"search_index={i}" for i in range(len(business.CITY_SEARCHES))}
