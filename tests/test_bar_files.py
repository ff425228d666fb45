"""Tests for reading the source store. All file contents are synthetic, and malformed lines are intentional."""

import csv
import gzip
import io
import os
import random

import pytest
from pyarrow import fs

from barlytics.errors import MissingColumnsError
from barlytics.operators.lines import (
    audit_files,
    split_and_rebalance_lines,
    collect_extra_headers,
    rejected_lines,
    parse_and_validate_lines,
)
from barlytics.session import session_settings
from barlytics.sources.bar_store import BarStore, extract_since, read_bars_csv
from barlytics.sources.object_store import (
    list_folder,
    list_objects,
    get_s3_options,
    write_objects,
)
from tests.support import (
    HEADER,
    LINE,
    assert_rows,
    day,
    sum_plan_metric,
    collect_sorted_rows,
    write_files,
)

EXPECTED_BAR = ("XX01", "AAA", "2022-12-31", "09:00", 10.0, 11.0, 9.0, 12.0, 100)
SINGLE_BAR_CSV = f"{HEADER}\n{LINE}\n"


def make_files_df(spark, files):
    return spark.createDataFrame(list(files.items()), "object_key string, body string")


def keys_of(df):
    return sorted({row.object_key for row in df.select("object_key").collect()})


def test_scans_select_files_by_folder_date(spark, tmp_path):
    day_keys = ["2022-12-31/a.csv", "2022-12-31/late/b.csv"]
    lookback_keys = ["2022-12-30/a.csv", *day_keys, "2023-01-02/a.csv"]
    other_keys = [
        "2022-12-29/a.csv",
        "2022-12-31_old/a.csv",
        "2022-13-01/a.csv",
        "backup/2022-12-31/a.csv",
        "2023-01-05",
    ]
    store = BarStore(
        spark,
        write_files(
            tmp_path, dict.fromkeys(lookback_keys + other_keys, SINGLE_BAR_CSV)
        ),
    )
    inventory_df = store.inventory(day("2022-12-31"))

    assert (
        keys_of(store.scan_day(day("2022-12-31")))
        == keys_of(inventory_df.filter("in_day_scan"))
        == day_keys
    )
    assert (
        keys_of(store.scan_since(day("2022-12-31")))
        == keys_of(inventory_df.filter("in_lookback_scan"))
        == lookback_keys
    )
    assert (
        keys_of(store.scan_all())
        == keys_of(inventory_df)
        == sorted(lookback_keys + other_keys)
    )


def test_scan_raises_when_no_files_match(spark, tmp_path):
    store = BarStore(spark, write_files(tmp_path, {"2022-12-20/a.csv": SINGLE_BAR_CSV}))
    (tmp_path / "2022-12-25").mkdir()
    for scan in (store.scan_day, store.scan_since):
        for empty_day in ("2022-12-25", "2022-12-31"):
            with pytest.raises(FileNotFoundError, match="no bar files"):
                scan(day(empty_day))


def test_required_column_must_be_in_at_least_one_file(spark, tmp_path):
    source = write_files(
        tmp_path, {"a.csv": HEADER.replace("Mnemonic", "mnemonic").replace(",Time", "")}
    )
    with pytest.raises(MissingColumnsError, match="Mnemonic, Time"):
        read_bars_csv(spark, source)
    assert (
        read_bars_csv(
            spark, write_files(tmp_path, {"b.csv": "Time,Mnemonic\n"})
        ).count()
        == 0
    )


def test_columns_are_matched_by_name_in_every_layout(spark, tmp_path):
    def quote_fields(line):
        return ",".join(f'"{field}"' for field in line.split(","))

    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    files = {
        "plain.csv": f"{HEADER}\n\n{LINE}\n{LINE}",
        "mirrored.csv": f"Extra,{reverse_fields(HEADER)}\nx,{reverse_fields(LINE)}\n",
        "exported.csv": f"\N{BYTE ORDER MARK}{quote_fields(HEADER)}\r\n\r\n{quote_fields(LINE)}\r\n",
        "narrow.csv": "EndPrice,ISIN\n1.5, xx \n",
        "header.csv": HEADER,
        "empty.csv": "",
    }
    assert_rows(
        read_bars_csv(spark, write_files(tmp_path, files)),
        [
            (key, *EXPECTED_BAR)
            for key in ("plain.csv", "plain.csv", "mirrored.csv", "exported.csv")
        ]
        + [("narrow.csv", " xx ", None, None, None, None, 1.5, None, None, None)],
    )
    assert_rows(
        audit_files(split_and_rebalance_lines(make_files_df(spark, files))),
        [
            ("plain.csv", 9, "", "", 2, 0),
            ("mirrored.csv", 10, "", "Extra", 1, 0),
            ("exported.csv", 9, "", "", 1, 0),
            (
                "narrow.csv",
                2,
                "Mnemonic,Date,Time,StartPrice,MinPrice,MaxPrice,TradedVolume",
                "",
                1,
                0,
            ),
            ("header.csv", 9, "", "", 0, 0),
            ("empty.csv", 0, HEADER, "", 0, 0),
        ],
    )


def test_parses_valid_numbers_and_drops_malformed_rows(spark, tmp_path):
    prices = {
        " 1.5 ": 1.5,
        "-.5": -0.5,
        "+2.": 2.0,
        "1E3": 1000.0,
        '"7"': 7.0,
        "": None,
        '"N/A"': None,
        "nan": None,
    }
    volumes = {
        " 7 ": 7,
        "-3": -3,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "NULL": None,
    }
    bad_prices = [
        "1e999",
        "-1e999",
        "inf",
        "Infinity",
        "NAN",
        "1d",
        "0x1p3",
        '"17,35"',
        "-",
        ".",
        "1e",
        "1 2",
    ]
    bad_volumes = ["12k", "30.5", "30.0", "1e3", str(2**63), "5L", "-"]
    files = {
        "header.csv": HEADER,
        "prices.csv": "\n".join(
            ["ISIN,EndPrice", *(f"x,{text}" for text in [*prices, *bad_prices])]
        ),
        "volumes.csv": "\n".join(
            ["ISIN,TradedVolume", *(f"x,{text}" for text in [*volumes, *bad_volumes])]
        ),
    }
    bars_df = read_bars_csv(spark, write_files(tmp_path, files)).select(
        "endprice", "tradedvolume"
    )
    assert_rows(
        bars_df,
        [(price, None) for price in prices.values()]
        + [(None, volume) for volume in volumes.values()],
    )


def test_fields_written_by_csv_module_round_trip(spark, tmp_path):
    rng = random.Random(3)
    alphabet = 'ab,"\\$ \té桜'
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(500)
    ]
    rows.append(['"' * 20_000, "x" * 20_000 + ",", "end"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["ISIN", 'It\'s, "odd"', "a.b"], *rows])
    source = write_files(
        tmp_path, {"2022-12-31/a.csv": buffer.getvalue(), "2022-12-31/b.csv": HEADER}
    )

    extract_df = extract_since(spark, source, day("2022-12-31"))
    assert extract_df.columns[9:] == ['it\'s, "odd"', "a.b"]
    assert_rows(
        extract_df.drop(*extract_df.columns[1:9]),
        [[field or None for field in row] for row in rows],
    )


def test_rejected_lines_report_line_number_and_first_reason(spark):
    reason_by_line = {
        f"{LINE},": "surplus_fields",
        ",AAA,never,09:00,oops,11,9,12,100,more": "surplus_fields",
        HEADER: "bad_number",
        ",AAA,never,09:00,oops": "bad_number",
        "NA,AAA,never,09:00": "missing_key",
        " ": "missing_key",
        "XX01,AAA,2022-11-31,9:05": "bad_date",
        "XX01,AAA,2022-12-31,24:00": "bad_time",
    }
    body = "\r\n".join([HEADER, "", "XX01,,2022-12-31,09:00", *reason_by_line])
    assert_rows(
        rejected_lines(
            parse_and_validate_lines(
                split_and_rebalance_lines(make_files_df(spark, {"a.csv": body}))
            )
        ),
        [
            ("a.csv", line_number, line, reason)
            for line_number, (line, reason) in enumerate(reason_by_line.items(), 4)
        ],
    )


def test_large_file_is_split_across_partitions_without_changing_rows(spark, tmp_path):
    body = "\r\n".join(
        [
            "\N{BYTE ORDER MARK}" + HEADER,
            *(f"{n}{LINE}" if n % 7 else "" for n in range(3000)),
        ]
    )
    files = {
        "2022-12-31/large.csv": body,
        "2022-12-31/other.csv": body.replace("ISIN", "Code"),
        "small.csv": SINGLE_BAR_CSV,
    }
    source = write_files(tmp_path, files)
    expected = collect_sorted_rows(
        BarStore(spark, source).scan_all().filter("line != ''")
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        lines_df = (
            BarStore(spark, source, large_file_bytes=1000)
            .scan_all()
            .filter("line != ''")
        )
        assert collect_sorted_rows(lines_df) == expected
        file_partitions = (
            lines_df.selectExpr("object_key", "spark_partition_id()")
            .distinct()
            .collect()
        )
        assert sum(key == "2022-12-31/large.csv" for key, _ in file_partitions) > 4
    assert (
        collect_sorted_rows(
            split_and_rebalance_lines(
                make_files_df(spark, files), large_file_bytes=1000
            ).filter("line != ''")
        )
        == expected
    )


def test_gzip_and_uncompressed_files_yield_same_rows(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(SINGLE_BAR_CSV.encode()))
    source = write_files(tmp_path, {"b.csv": SINGLE_BAR_CSV})
    assert_rows(
        read_bars_csv(spark, source),
        [("a.csv.gz", *EXPECTED_BAR), ("b.csv", *EXPECTED_BAR)],
    )


def test_object_keys_with_special_characters_round_trip(spark, tmp_path):
    names = [
        "a b+c",
        "100%",
        "%20",
        "%5Fx",
        "_x",
        ".x",
        "_a/b",
        "k=v/x",
        "09:00",
        "[x]*?{y}",
        "é桜",
        "#1",
        "x.gz",
    ]
    files = {f"2022-12-31/{name}": SINGLE_BAR_CSV for name in names} | {
        "2022-12-31/empty": ""
    }
    source = str(tmp_path / "a store+é")
    write_objects(make_files_df(spark, files), source)
    store = BarStore(spark, source)

    assert_rows(
        read_bars_csv(spark, source),
        [(key, *EXPECTED_BAR) for key, body in files.items() if body],
    )
    assert keys_of(store.scan_files(store.dated_files())) == sorted(
        key for key, body in files.items() if body
    )
    sizes_df = store.inventory(day("2022-12-31")).select("object_key", "size_bytes")
    assert_rows(sizes_df, [(key, len(body)) for key, body in files.items()])


def test_extra_columns_are_all_kept_when_their_names_collide(spark, tmp_path):
    files = {
        "2022-12-31/a.csv": f"{HEADER},Currency,Reason,isin\n{LINE},EUR,late,lower\n",
        "2022-12-31/b.csv": "ISIN,currency,currency_2,object_key\nXX02,eur,usd,key\n",
    }
    extract_df = extract_since(spark, write_files(tmp_path, files), day("2022-12-31"))
    assert extract_df.columns[9:] == [
        "currency",
        "reason",
        "currency_3",
        "currency_2",
        "isin_2",
        "object_key",
    ]
    assert_rows(
        extract_df.drop(*extract_df.columns[1:9]),
        [
            ("XX01", "EUR", "late", None, None, "lower", None),
            ("XX02", None, None, "eur", "usd", None, "key"),
        ],
    )


def test_extra_column_count_is_not_limited(spark):
    names = [f"c{n:04}" for n in range(1500)]
    assert (
        collect_extra_headers(
            split_and_rebalance_lines(make_files_df(spark, {"a.csv": ",".join(names)}))
        )
        == names
    )


def test_batch_scan_reads_only_batch_files_despite_old_mtime(spark, tmp_path):
    store = BarStore(
        spark,
        write_files(
            tmp_path, {f"2022-12-31/{n:02}.csv": SINGLE_BAR_CSV for n in range(36)}
        ),
    )
    os.utime(tmp_path / "2022-12-31/00.csv", (10**9, 10**9))
    batch_df = store.dated_files().filter("object_key < '2022-12-31/10'")
    assert sum_plan_metric(store.scan_files(batch_df), "numFiles") == 10


def test_large_folder_is_listed_in_bounded_batches(spark, tmp_path):
    files = {f"big/{n}.csv": "x" * n for n in range(250)} | {
        f"big/late/{n}/deep/a.csv": "" for n in range(9)
    }
    files |= {"small/a.csv": "x", "top.csv": ""}
    root = write_files(tmp_path, files | {"big/_hidden/a.csv": "", "big/.a.crc": ""})
    assert list(
        map(
            len,
            list_folder(fs.SubTreeFileSystem(root, fs.LocalFileSystem()), "big", 100),
        )
    ) == [100, 100, 51]
    assert_rows(
        list_objects(spark, root, batch_rows=100),
        [(key, len(body)) for key, body in files.items()],
    )


def test_tasks_resolve_paths_through_viewfs_mount_table(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.sample.link./bars", tmp_path.as_uri()
    )
    write_objects(
        make_files_df(spark, {"2022-12-31/a.csv": SINGLE_BAR_CSV}),
        "viewfs://sample/bars/store",
    )
    assert_rows(
        list_objects(spark, "viewfs://sample/bars/store"),
        [("2022-12-31/a.csv", len(SINGLE_BAR_CSV))],
    )
    assert_rows(
        read_bars_csv(spark, "viewfs://sample/bars/store"),
        [("2022-12-31/a.csv", *EXPECTED_BAR)],
    )


def test_per_bucket_s3_settings_override_global_settings():
    # Dummy endpoints and access key.
    settings = {
        "fs.s3a.endpoint": "a.example",
        "fs.s3a.bucket.bars.endpoint": "b.example",
        "fs.s3a.access.key": "a",
    }
    assert get_s3_options(settings.get, "bars") == {
        "endpoint_override": "b.example",
        "access_key": "a",
        "scheme": "https",
    }
