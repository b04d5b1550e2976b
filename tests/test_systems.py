"""Test that jobs reading from and writing to external systems produce the same rows with database and file backends."""

from collections import Counter
from dataclasses import dataclass, field
from datetime import date

import pytest

from lotloom.plans.closing import queries as closing
from lotloom.plans.confirmations import queries as confirmations
from lotloom.plans.interfaces.load import arrivals
from lotloom.plans.interfaces.queries import load_interface_tables
from lotloom.plans.standards import queries as standards
from lotloom.systems import System
from tests.building import Crash, table


@dataclass
class FlakySystem:
    """System wrapper that applies every write but simulates a lost connection after the first write to each table."""

    system: System
    reached: set = field(default_factory=set)

    def read(self, table_spec):
        return self.system.read(table_spec)

    def append(self, table_spec, *args):
        self.system.append(table_spec, *args)
        self._fail_once(table_spec.name)

    def merge(self, table_spec, *args):
        self.system.merge(table_spec, *args)
        self._fail_once(table_spec.name)

    def _fail_once(self, table_name):
        if table_name not in self.reached:
            self.reached.add(table_name)
            raise Crash(table_name)


def test_load_report_totals_match_upstream_job_outputs(spark, medium_dir):
    report_rows = load_interface_tables(spark, medium_dir).collect()
    headers = confirmations.post_confirmations(spark, medium_dir).collect()
    closings = closing.close_orders(spark, medium_dir).collect()
    standard_times = standards.standard_times(spark, medium_dir).collect()

    def get_row_counts(table_name):
        return {
            row.subject_no: row.row_count
            for row in report_rows
            if row.target_table == table_name
        }

    assert get_row_counts("CONFIRMATION") == Counter(row.order_no for row in headers)
    assert get_row_counts("CLOSING") == {
        row.order_no: 1 for row in closings if row.header_ok
    }
    assert get_row_counts("CLOSING_ITEM") == {
        row.order_no: row.item_count for row in closings if row.items_ok
    }
    assert get_row_counts("STANDARD_TIME") == Counter(
        row.product_no for row in standard_times
    )
    confirmed_qty = sum(
        row.qty_sum or 0 for row in report_rows if row.target_table == "CONFIRMATION"
    )
    assert confirmed_qty == sum(row.good_qty or 0 for row in headers)
