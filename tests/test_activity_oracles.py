"""Activity-log analytics agree with their reference SQL."""

import pytest

from playmart.jobs import activity
from playmart.plans import activity_sql
from tests.compare import assert_same_rows

CASES = [
    (activity.dedupe_event_log, activity_sql.DEDUPE_EVENT_LOG),
    (activity.validate_event_log, activity_sql.VALIDATE_EVENT_LOG),
    (activity.event_log_profile, activity_sql.EVENT_LOG_PROFILE),
    (activity.out_of_order_events, activity_sql.OUT_OF_ORDER_EVENTS),
    (activity.plays_by_hour_weekday, activity_sql.PLAYS_BY_HOUR_WEEKDAY),
    (activity.plays_by_location, activity_sql.PLAYS_BY_LOCATION),
    (activity.plays_by_platform, activity_sql.PLAYS_BY_PLATFORM),
    (activity.daily_active_users, activity_sql.DAILY_ACTIVE_USERS),
    (activity.monthly_active_users, activity_sql.MONTHLY_ACTIVE_USERS),
    (activity.listening_time_by_level_month, activity_sql.LISTENING_TIME_BY_LEVEL_MONTH),
    (activity.error_rate_daily, activity_sql.ERROR_RATE_DAILY),
    (activity.session_summary, activity_sql.SESSION_SUMMARY),
    (activity.inactivity_sessions, activity_sql.INACTIVITY_SESSIONS),
    (activity.user_activity_summary, activity_sql.USER_ACTIVITY_SUMMARY),
    (activity.upgrade_conversion, activity_sql.UPGRADE_CONVERSION),
    (activity.retention_cohorts, activity_sql.RETENTION_COHORTS),
    (activity.churned_users, activity_sql.CHURNED_USERS),
    (activity.level_split_monthly, activity_sql.LEVEL_SPLIT_MONTHLY),
    (activity.new_vs_returning_daily, activity_sql.NEW_VS_RETURNING_DAILY),
    (activity.song_co_play_pairs, activity_sql.SONG_CO_PLAY_PAIRS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = str(data_root / scale)
    assert_same_rows(job(spark, folder), folder, sql)
