"""Slow, row-by-row versions of what SQL cannot state conveniently."""

import csv
import datetime as dt
import io
import re
import statistics
from collections import defaultdict

from tests.support import read_arrow

REQUIRED = ["Date", "Site_No", "Item_No", "Quantity"]
DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def parse_date(text):
    for pattern in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        try:
            moment = dt.datetime.strptime(text, pattern)
        except ValueError:
            continue
        if moment.strftime(pattern) == text:
            return moment.date()
    return None


def parse_export(text):
    """A file's status, header, and records as (problem, fields by header name)."""
    lines = [
        line
        for line in csv.reader(
            io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        )
        if line
    ]
    if not lines:
        return "empty", [], []
    header = lines[0]
    if not set(REQUIRED) <= set(header):
        return "missing_columns", header, []
    if len(set(header)) < len(header):
        return "repeated_column", header, []
    return (
        "accepted",
        header,
        [
            (get_record_error(header, line), dict(zip(header, line)))
            for line in lines[1:]
        ],
    )


def get_record_error(header, line):
    if len(line) != len(header):
        return "bad_width"
    record = dict(zip(header, line))
    if not record["Site_No"] or not record["Item_No"]:
        return "bad_key"
    if parse_date(record["Date"]) is None:
        return "bad_date"
    if any(
        record.get(name) and not DECIMAL.fullmatch(record[name])
        for name in ("Quantity", "PriceList")
    ):
        return "bad_number"
    return None


def read_exports(data_dir):
    return {
        row["file_id"]: parse_export(row["csv_text"])
        for row in read_arrow(data_dir, "export_files").to_pylist()
    }


class Trees:
    def __init__(self, data_dir):
        self.nodes = {
            node["node_id"]: node
            for node in read_arrow(data_dir, "tree_nodes").to_pylist()
        }
        self.roots = [node for node in self.nodes.values() if node["node_depth"] == 0]

    def __call__(self, row):
        score = 0.0
        for node in self.roots:
            while not node["is_leaf"]:
                value = row[node["feature"]]
                goes_left = (
                    node["missing_left"] if value is None else value < node["threshold"]
                )
                node = self.nodes[node["left_id" if goes_left else "right_id"]]
            score += node["leaf_value"]
        return score


def load_series(data_dir):
    """The period rows of each series, in date order."""
    series = defaultdict(list)
    for row in sorted(
        read_arrow(data_dir, "period_rows").to_pylist(),
        key=lambda row: row["start_date"],
    ):
        series[row["site_no"], row["item_no"]].append(row)
    return list(series.values())


def predict_recursively(score, known, steps):
    totals = [0.0] * 28 + [row["quantity"] for row in known]
    idle = known[-1]["days_since_last_sale"] if known else 0.0
    for step in steps:
        row = (
            step
            | {f"lag_{lag}": totals[-lag] for lag in range(1, 29)}
            | {"days_since_last_sale": idle}
        )
        for name, statistic in {
            "mean": statistics.fmean,
            "sum": sum,
            "std": statistics.pstdev,
        }.items():
            row |= {
                f"rolling_{name}_{size}": statistic(totals[-size:])
                for size in (3, 7, 14, 28)
            }
        totals.append(max(score(row), 0.0))
        idle = 0.0 if totals[-1] else idle + 1
        yield totals[-1]


def compute_future_forecasts(data_dir, horizon=6):
    """The next periods of every series, ended ones too."""
    trees = Trees(data_dir)
    holidays = (
        read_arrow(data_dir, "holiday_dates").drop_null()["holiday_date"].to_pylist()
    )
    forecasts = []
    for known in load_series(data_dir):
        steps = [
            build_future_row(known[-1], step, holidays)
            for step in range(1, horizon + 1)
        ]
        scores = predict_recursively(trees, known, steps)
        forecasts += [
            step | {"predicted_quantity": score} for step, score in zip(steps, scores)
        ]
    return forecasts


def build_future_row(latest, step, holidays):
    start = latest["start_date"] + dt.timedelta(14 * step)
    end = start + dt.timedelta(13)
    return latest | {
        "step_no": step,
        "start_date": start,
        "end_date": end,
        "cal_month": end.month,
        "iso_week": end.isocalendar().week,
        "cal_year": end.year,
        "is_payday_window": not 1 < end.day < 25,
        "is_holiday": any(start <= holiday <= end for holiday in holidays),
        "days_to_next_holiday": min(
            ((holiday - end).days for holiday in holidays if holiday > end), default=0
        ),
        "days_since_last_holiday": min(
            ((end - holiday).days for holiday in holidays if holiday < end), default=0
        ),
    }
