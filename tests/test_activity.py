from quarry.plans import activity
from tests.oracle import assert_same_rows, spark_rows


def test_roster_logins(spark, odd):
    assert_same_rows(activity.roster_logins(spark, odd), odd, activity.ROSTER_LOGINS_SQL)


def test_member_push_report_formats(spark, odd):
    for fmt in ("json", "csv", "parquet", "orc"):
        df = activity.member_push_report(spark, odd, fmt=fmt)
        assert df.columns == ["login", "pushes"]
        assert_same_rows(df, odd, activity.MEMBER_PUSH_REPORT_SQL, ordered=True)


def test_member_push_report_refuses_existing_path(spark, odd, tmp_path):
    target = str(tmp_path / "report")
    activity.member_push_report(spark, odd, output_path=target).count()
    try:
        activity.member_push_report(spark, odd, output_path=target).count()
    except Exception as err:
        assert "already exists" in str(err).lower() or "path" in str(err).lower()
    else:
        raise AssertionError("second write to the same path must fail")


def test_event_counts(spark, odd):
    df = activity.activity_event_counts(spark, odd)
    assert_same_rows(df, odd, activity.ACTIVITY_EVENT_COUNTS_SQL)
    (row,) = df.collect()
    assert row.typed_events <= row.all_events <= row.all_rows


def test_pushes_per_login_ordered(spark, odd):
    assert_same_rows(activity.pushes_per_login(spark, odd), odd,
                     activity.PUSHES_PER_LOGIN_SQL, ordered=True)


def test_top_pushers(spark, odd):
    assert_same_rows(activity.top_pushers(spark, odd), odd, activity.TOP_PUSHERS_SQL, ordered=True)


def test_member_filters_agree(spark, odd):
    plain = activity.member_events(spark, odd)
    assert_same_rows(plain, odd, activity.MEMBER_EVENTS_SQL)
    assert_same_rows(activity.member_events_sql_udf(spark, odd), odd, activity.MEMBER_EVENTS_SQL)
    assert_same_rows(activity.member_events_broadcast_udf(spark, odd), odd, activity.MEMBER_EVENTS_SQL)


def test_event_type_like(spark, odd):
    assert_same_rows(activity.event_type_like(spark, odd), odd, activity.EVENT_TYPE_LIKE_SQL)


def test_preview_is_sub_multiset(spark, odd):
    from quarry import tables
    preview = activity.activity_preview(spark, odd, n=20)
    rows = spark_rows(preview)
    assert len(rows) == 20
    full = set(spark_rows(tables.load(spark, odd, "activity_log")))
    assert set(rows) <= full


def test_json_roundtrip(spark, odd):
    assert_same_rows(activity.activity_json_roundtrip(spark, odd), odd,
                     activity.ACTIVITY_JSON_ROUNDTRIP_SQL)
