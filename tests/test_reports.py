"""Reports on a few rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

from usagemart.plans import reports

MESSAGE = "id string, conversation_id string, model_id string, is_error boolean, created_at timestamp_ntz"


def day(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 8, 1, hour) + dt.timedelta(days=n)


def test_stickiness_counts_users_of_thirty_days(spark):
    visits = [(1, day(0)), (1, day(0, 20)), (1, day(29)), (2, day(0)), (2, day(31)), (None, day(1))]
    fact = spark.createDataFrame(visits, "user_sk bigint, message_created_at timestamp_ntz")
    got = {(r.day - dt.date(2025, 8, 1)).days: (r.dau, r.mau, r.stickiness) for r in reports.dau_mau_stickiness(fact).collect()}
    assert sorted(got) == list(range(32))  # days without visits as well
    assert got[0] == (2, 2, 1.0) and got[1] == (0, 2, 0.0) and got[29] == (1, 2, 0.5)
    assert got[30] == (0, 1, 0.0)  # user 2 was last seen 30 days before
    assert got[31] == (1, 2, 0.5)


def test_abandonment_looks_at_the_last_message_only(spark):
    messages = spark.createDataFrame([
        ("m1", "talk1", "small", True, day(0, 9)), ("m2", "talk1", "small", False, day(0, 10)),  # an error, then an answer
        ("m3", "talk2", "small", False, day(0, 9)), ("m4", "talk2", "small", True, day(0, 9)),  # equal times: the greater id is last
        ("m5", "talk3", "large", True, day(0, 23)), ("m6", "talk3", "small", True, day(1, 0)),  # counts for the next day
    ], MESSAGE)
    got = {(r.day.day, r.model_id): (r.conversations, r.ended_in_error, r.abandonment_rate)
           for r in reports.conversation_abandonment(messages).collect()}
    assert got == {(1, "small"): (2, 1, 0.5), (2, "small"): (1, 1, 1.0)}


def test_upgrades_follow_each_user_from_term_to_term(spark):
    plans = spark.createDataFrame([("f", "Free"), ("b", "Basic"), ("u", "Ultra")], "id string, plan_type string")
    terms = [("s1", "ann", "f", day(0)), ("s2", "ann", "b", day(31)), ("s3", "ann", "u", day(40)), ("s4", "ann", "b", day(70)),
             ("s5", "bob", "f", day(3)), ("s6", "bob", "b", day(35)), ("s7", "cat", "gone", day(1)), ("s8", "cat", "b", day(36)),
             ("s9", "dan", "u", day(2))]
    subscriptions = spark.createDataFrame([(*t, None, "Active") for t in terms],
                                          "id string, user_id string, plan_id string, start_time timestamp_ntz, end_time timestamp_ntz, active_status string")
    got = {(r.month, r.from_plan_type, r.to_plan_type, r.move, r.users, r.moves)
           for r in reports.plan_upgrade_funnel(subscriptions, plans).collect()}
    assert got == {("2025-09", "Free", "Basic", "upgrade", 2, 2), ("2025-09", "Basic", "Ultra", "upgrade", 1, 1),
                   ("2025-10", "Ultra", "Basic", "downgrade", 1, 1), ("2025-09", None, "Basic", None, 1, 1)}
