from tillhouse.sources.lake import BRONZE

CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"


def test_tables_use_zstd_unless_session_sets_codec(spark, lake):
    assert (
        lake.replace(BRONZE, "numbers", spark.range(1))
        .inputFiles()[0]
        .endswith(".zstd.parquet")
    )
    spark.conf.set(CODEC_CONFIG_KEY, "snappy")
    try:
        assert (
            lake.replace(BRONZE, "numbers", spark.range(1))
            .inputFiles()[0]
            .endswith(".snappy.parquet")
        )
    finally:
        spark.conf.unset(CODEC_CONFIG_KEY)
