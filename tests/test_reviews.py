"""Tests for merging manually reviewed groups into the firm-to-group mapping."""

from firmtree.jobs.build import remap
from firmtree.jobs.reviews import apply_reviews
from firmtree.queries.curation import apply_group_reviews
from firmtree.queries.dataset import Dataset
from firmtree.sources.commented_csv import MAPPING_COLUMNS
from firmtree.sources.warehouse import MAPPING
from tests.support import collect_multiset


def test_build_reads_new_mapping_version_and_applying_reviews_is_idempotent(
    spark, odd, tmp_path
):
    dataset = Dataset(spark, odd.folder, str(tmp_path))
    first_pass_df = apply_group_reviews(spark, odd.folder, str(tmp_path)).select(
        *MAPPING_COLUMNS
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "unusable_links" / "*"))
    assert (
        collect_multiset(
            quarantined_df.dropna(subset="review_id").select("review_id")
        ).total()
        == 5
    )

    output_paths = dataset.output("mapping"), dataset.output("unusable_links")
    second_pass_df = apply_reviews(
        first_pass_df, dataset["group_reviews"], *output_paths
    )
    assert collect_multiset(second_pass_df.select("action")).keys() == {
        ("kept",),
        ("confirmed",),
    }
    remap(dataset.output("mapping"), dataset.warehouse)
    assert collect_multiset(dataset.warehouse.table(MAPPING)) == collect_multiset(
        first_pass_df
    )
