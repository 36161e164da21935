"""Session settings that force small test tables through the large-scale code paths."""

from contextlib import contextmanager

from tallymill.operators.skew import HOT_KEY_ROWS_SETTING, SLICE_SETTING

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "10",
    SLICE_SETTING: "2700",
}


@contextmanager
def changed_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
