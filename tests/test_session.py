from reelscope.session import build_session


def test_given_settings_are_kept(spark):
    """A session built without a master or partition number leaves those of the running one alone."""
    before = spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions")
    again = build_session()
    assert (again.sparkContext.master, again.conf.get("spark.sql.shuffle.partitions")) == before
