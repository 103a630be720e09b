"""Session settings and the shared checkpoint folder."""

from tapline.session import RECOMMENDED_CONF, checkpoint_root, scratch_path


def test_recommended_settings_are_applied(spark):
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled", "spark.sql.session.timeZone"):
        assert spark.conf.get(key) == RECOMMENDED_CONF[key]


def test_scratch_paths_live_below_the_checkpoint_root_and_are_unique(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "streams/x"), scratch_path(spark, "streams/x")
    assert a.startswith(root + "/tapline/streams/x/") and b.startswith(root) and a != b
