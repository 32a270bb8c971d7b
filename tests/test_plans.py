"""Test that physical plans minimize reads and shuffles and keep execution in the JVM where possible."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from holdover import replay
from holdover.functions.times import is_before
from holdover.operators.events import usable_events
from holdover.operators.messages import filter_valid, label_mixed_source, validate
from holdover.operators.slicing import SLICE_ROWS_SETTING
from holdover.plans.histories import event_timeline
from holdover.queries import audits, lookups, monitoring, sizing, warehouse
from holdover.session import temporary_settings
from holdover.sources.tables import Feeds
from holdover.storage import Folder
from tests.feeds import BASE_TIME


@pytest.fixture
def feeds(spark, data_root) -> Feeds:
    return Feeds(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_replay_shuffles_once_and_prunes_unused_columns(feeds, plan):
    plan_text = plan(replay(usable_events(*feeds.read_typed())))
    assert steps(plan_text).count("Exchange") == 1
    assert "color" not in plan_text and "publish_time" not in plan_text
    assert plan_text.count("PushedFilters: [IsNotNull(id)]") == 2


@pytest.mark.parametrize(
    "operator", [lambda *typed_dfs: replay(usable_events(*typed_dfs)), event_timeline]
)
def test_hot_keys_add_one_filtered_scan_per_source(feeds, plan, monkeypatch, operator):
    def create_table_spy(folder, name, df):
        plans.append(plan(df))
        return original_create_table(folder, name, df)

    plans = []
    original_create_table = Folder.create_table
    monkeypatch.setattr(Folder, "create_table", create_table_spy)
    with temporary_settings(feeds.spark, {SLICE_ROWS_SETTING: "30"}):
        plans.append(plan(operator(*feeds.read_typed())))
    for table in ("core_events", "lookup_updates"):
        hot_key_filters, full_scan_filters = re.findall(
            rf"{table}\.parquet\]\nPushedFilters: (.*)", "".join(plans)
        )
        assert (
            re.search(r"(In|EqualTo)\(id", hot_key_filters)
            and full_scan_filters == "[IsNotNull(id)]"
        )


def test_cutover_filter_is_pushed_down_to_both_scans(feeds, plan):
    plan_text = plan(
        usable_events(*feeds.read_typed()).where(is_before("event_time", BASE_TIME))
    )
    assert len(re.findall(r"PushedFilters: .*LessThan\(event_time", plan_text)) == 2


def test_payloads_and_timestamps_are_parsed_once(feeds, plan):
    plan_text = plan(
        filter_valid(validate(label_mixed_source(feeds.read("mixed_messages"))))
    )
    assert plan_text.count("parseJson") == plan_text.count("RLIKE") == 1


@pytest.mark.parametrize(
    "query",
    [
        audits.core_history,
        audits.key_event_timeline,
        lookups.stale_lookup_arrivals,
        monitoring.clock_skew_by_key,
    ],
)
def test_deduplication_and_windows_share_one_shuffle(feeds, plan, query):
    assert steps(plan(query(feeds.spark, feeds.folder))).count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        warehouse.enrich_latest_snapshot,
        monitoring.hot_keys,
        monitoring.late_messages,
        monitoring.lookup_feed_outages,
        sizing.key_idle_sessions,
        sizing.state_size_by_day,
        sizing.forecast_hourly_load,
    ],
)
def test_unbuffered_reports_avoid_python_udfs_and_nested_loop_joins(feeds, plan, query):
    operator_names = " ".join(steps(plan(query(feeds.spark, feeds.folder))))
    assert "Exchange" in operator_names and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", operator_names
    )
