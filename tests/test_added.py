import pytest

from quarry.plans import activity, forum, retail, trading
from tests.oracle import assert_same_rows

CASES = [(activity, "member_commit_counts", False), (forum, "votes_by_type_per_post", False),
         (retail, "daily_sales", True), (trading, "hourly_traded_value", False),
         (forum, "question_answer_delay", False), (retail, "product_return_rates", False),
         (trading, "client_net_positions", False), (forum, "tag_popularity", True),
         (trading, "symbol_daily_vwap", False), (activity, "member_activity_by_day", False),
         (trading, "symbol_session_prices", False)]


@pytest.mark.parametrize("module,name,ordered", CASES)
def test_matches_sql(spark, odd, module, name, ordered):
    assert_same_rows(getattr(module, name)(spark, odd), odd, getattr(module, name.upper() + "_SQL"),
                     ordered=ordered)
