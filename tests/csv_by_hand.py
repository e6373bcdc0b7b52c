"""Pure-Python reference implementation of CSV drop parsing, used to verify the Spark jobs."""

import csv
import io
import re
from typing import NamedTuple

from martwright.sources.csv_files import DROP_TABLES


class ParsedDrop(NamedTuple):
    table: str
    path: str
    header: list[str]
    accepted: list[dict]
    rejected: list[list[str]]


def parse_drops(files: dict[str, str]) -> list[ParsedDrop]:
    """Parse the entries of `files` (path -> content) that match the drop file naming pattern."""
    drops = []
    for path, text in files.items():
        table = path.partition("/")[0]
        if table in DROP_TABLES and re.fullmatch(rf"{table}/{table}_[^/]*\.csv", path):
            lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
            raw_header, *records = [
                record for record in csv.reader(lines) if record
            ] or [[]]
            header = [name.lower() for name in raw_header]
            accepted = [
                {name: value or None for name, value in zip(header, record)}
                for record in records
                if len(record) == len(header)
            ]
            rejected = [record for record in records if len(record) != len(header)]
            drops.append(ParsedDrop(table, path, header, accepted, rejected))
    return drops


def expected_aligned_rows(
    drops: list[ParsedDrop], table: str, columns: list[str]
) -> list[tuple]:
    table_drops = [drop for drop in drops if drop.table == table]
    return [
        (drop.path, *map(row.get, columns))
        for drop in table_drops
        for row in drop.accepted
    ]


def expected_load_summary(drops: list[ParsedDrop]) -> list[tuple]:
    summary = []
    for table in DROP_TABLES:
        table_drops = [drop for drop in drops if drop.table == table]
        columns = sorted({name for drop in table_drops for name in drop.header})
        rows = expected_aligned_rows(table_drops, table, columns)
        reject_count = sum(len(drop.rejected) for drop in table_drops)
        null_count = sum(row.count(None) for row in rows)
        summary.append(
            (table, len(table_drops), len(columns), len(rows), reject_count, null_count)
        )
    return summary
