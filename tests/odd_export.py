"""A small synthetic export, deliberately corrupted to cover every kind of data quality issue."""

import json

from tests.support import make_delivery, make_period, make_version


def make_payload(*month_ranges: tuple[str | None, str | None]) -> str:
    entries = [
        {"tuThang": start, "denThang": end, "mucLuong": 1}
        for start, end in month_ranges
    ]
    return json.dumps({"listDetails": entries}, indent=1)


def make_employment_history(
    first_id: int, master_id: int, nld_id: int, *employers: str | None
) -> list[dict]:
    """Build one period per employer, in consecutive years starting from 2021."""
    return [
        make_period(
            first_id + n,
            master_id,
            f"{2021 + n}01",
            f"{2021 + n}12",
            f"{n}00",
            employer,
            nld_id,
        )
        for n, employer in enumerate(employers)
    ]


DEBT_FIELDS = {
    "dd_ma_don_vi": "E",
    "nam_no_bhxh": " 1.0",
    "dd_ty_le_no_bhxh": "0.12345",
}
MASTER = [
    make_version(
        1, "A", "2025-11-01 00:00:00", raw_response=make_payload(("201001", "201012"))
    ),
    make_version(9, "A", "2026-03-31T23:59:59.5", raw_response="<html>"),
    make_version(
        10,
        "A",
        "2026-03-31 23:59:59.500000",
        nam_tg_bhxh="1",
        thang_tg_bhxh="0",
        **DEBT_FIELDS,
    ),
    make_version(
        10,
        "A",
        "2026-03-31 23:59:59.500000",
        nam_tg_bhxh="1",
        thang_tg_bhxh="0",
        **DEBT_FIELDS,
    ),
    make_version(
        11, "A", "2026-02-30 00:00:00", raw_response='{"listDetails": [{"tuThang": "2'
    ),
    make_version(
        20, None, "2026-01-01 00:00:00", 2, raw_response='{"listDetails": null}'
    ),
    make_version(
        21,
        None,
        "2026-07-01 00:00:00",
        3,
        raw_response='[{"listDetails": []}]',
        **DEBT_FIELDS,
    ),
    make_version(
        30,
        " A",
        "########",
        4,
        raw_response=make_payload(),
        nam_tg_bhxh="0",
        thang_tg_bhxh="0",
    ),
    make_version(
        31, " A", "2026-01-01", 4, raw_response="", dd_ma_don_vi="E", thang_no_bhxh="-3"
    ),
    make_version(40, "B", "2026-05-01 00:00:00", 5, raw_response='{"listdetails": []}'),
    make_version(
        41, "B", "2026-06-01 00:00:00", 5, raw_response=make_payload(("202001", None))
    ),
    make_version(
        50,
        "C",
        "2026-01-01 00:00:00",
        6,
        raw_response=make_payload(("202101", "202112")),
    ),
    make_version(
        51, "D", "2026-01-01 00:00:00", 7, raw_response='{"listDetails": "none"}'
    ),
    make_version(
        52,
        "Đ",
        "2026-01-01 00:00:00",
        8,
        raw_response='{"listDetails": {"tuThang": "1"}}',
    ),
    make_version(53, "C", "2025-01-01 00:00:00", 7, raw_response=make_payload()),
    make_version(60, "N/A", "2026-01-01 24:00:00", 9, ma_cd="x" * 51, is_errors="Y"),
    make_version(61, "", "2026-01-01 00:00:00", 10, raw_response="null"),
]

FUND_FIELDS = {
    "is_bhxh": "1",
    "is_bhyt": " 1.0",
    "is_bhtn": "Y",
    "tyle_bhxh": "25.5",
    "tyle_bhyt": "3%",
}
BAD_MONTHS = [
    "195912",
    "202701",
    "202000",
    "202013",
    "2020-01",
    "\t202001",
    "202001\n",
    "２０２００１",
]
BAD_SALARIES = [
    "",
    " ",
    "N/A",
    "-5",
    "+5",
    ".5",
    "5.",
    "1e3",
    "9999999999999999.995",
    "9" * 40,
]
DETAIL = [
    make_period(1, 1, "201001", "201012"),
    make_period(2, 1, "202001", "202002", "90"),
    make_period(3, 9, "202001", "202003", "90"),
    make_period(4, 9, "202001", "202003", None, None),
    make_period(
        5, 10, "202001", "202012", "1,234.005", ten_don_vi=" Old name ", **FUND_FIELDS
    ),
    make_period(
        5, 10, "202001", "202012", "1,234.005", ten_don_vi=" Old name ", **FUND_FIELDS
    ),
    make_period(
        6,
        10,
        " 202001.0 ",
        "202012",
        "1234.01",
        ten_don_vi="n/a",
        ghi_chu='a "b",\r\n\\ 🙂',
    ),
    make_period(7, 10, "202006", "202107", "0", ten_don_vi="New name", ghi_chu=""),
    make_period(8, 10, "202108", "202108", None, None, is_bhxh="1", tyle_bhxh="-0.5"),
    make_period(
        9,
        10,
        "196001",
        "196002",
        "9999999999999999.99",
        "e",
        is_bhxh="1",
        tyle_bhxh="-0.5",
    ),
    make_period(10, 10, "202110", "202612", "0.005", ghi_chu=" #x\n"),
    make_period(11, 10, nld_id=99, salary="bad"),
    make_period(12, 10, "202003", "202001"),
    make_period(13, 10, None, "202001"),
    make_period(14, 10, "", None, employer=""),
    make_period(15, 11, "199001", "199001"),
    make_period(20, 20, nld_id=2),
    make_period(21, 21, "197001", "197512", "0", "", nld_id=3),
    make_period(22, 21, "197506", "197601", "7", None, nld_id=3),
    make_period(30, 30, nld_id=4),
    make_period(40, 40, "200001", "200512", nld_id=5),
    make_period(41, 41, "202001", "202013", nld_id=5),
    make_period(45, 70, "201501", "201502", nld_id=11),
    make_period(46, 404),
    make_period(47, 61, "198001", "198001", None, nld_id=10),
    *make_employment_history(50, 50, 6, "E", "F", None, "G"),
    *make_employment_history(60, 51, 7, "E", "F", None, "G"),
    *make_employment_history(70, 52, 8, "E", "F", None, "E"),
    *(make_period(100 + n, 10, month, "202601") for n, month in enumerate(BAD_MONTHS)),
    *(make_period(200 + n, 10, salary=salary) for n, salary in enumerate(BAD_SALARIES)),
]

NEXT_MASTER = [
    MASTER[0],
    make_version(12, "A", "2025-01-01 00:00:00"),
    make_version(41, "F", "2026-06-01 00:00:00", 5),
    make_version(54, "D", "2026-10-01 00:00:00", 7),
    make_version(70, "G", "2026-10-02 00:00:00", 11),
    make_version(70, "G", "2026-10-02 00:00:00", 11),
]
NEXT_DETAIL = [
    DETAIL[0],
    make_period(9, 70, "196101", "196101", nld_id=11),
    make_period(12, 10, "202001", "202003"),
    make_period(10, 10, "202110", "202512", "0.005"),
    make_period(300, 50, "202501", "202502", nld_id=6),
    make_period(300, 50, "202501", "202502", nld_id=6),
]

MASTER_HEADER = "ID,NLD_ID,SO_SO_BHXH,CREATED_AT,RAW_RESPONSE"
DETAIL_HEADER = "ID,MASTER_ID,NLD_ID,TU_THANG,DEN_THANG,CREATED_AT,MUC_LUONG"
SINGLE_MASTER_CSV = (
    f'{MASTER_HEADER}\n9,1,007,2026-01-01 00:00:00,"{{""a"":\r\n\n1, \\}}"\n'
)
SINGLE_DETAIL_CSV = f"{DETAIL_HEADER}\n1,9,1,202001,202003,,5\n"
DUPLICATE_DETAIL_CSVS = (
    f"{MASTER_HEADER}\n11,2,008,,\n",
    f"{DETAIL_HEADER}\n" + "3,11,2,202001,202001,,0\n" * 2,
)
DELIVERIES = [
    make_delivery(1, SINGLE_MASTER_CSV, SINGLE_DETAIL_CSV),
    make_delivery(
        2,
        '\ufeff"CREATED_AT","ID","NLD_ID","SO_SO_BHXH"\r\n\r\n"2026-01-01T00:00:00","10","","007"',
        f'MA_CHI_NHANH,{DETAIL_HEADER}\r\n x ,2,10,,202002,202004,,"1,000"\r\n\r\n',
    ),
    make_delivery(3, *DUPLICATE_DETAIL_CSVS, 1, 2),
    make_delivery(4, *DUPLICATE_DETAIL_CSVS, 1, 2),
    make_delivery(5, None, SINGLE_DETAIL_CSV),
    make_delivery(6, "ID,nld_id, CREATED_AT\n1,2,3\n", SINGLE_DETAIL_CSV),
    make_delivery(
        7,
        SINGLE_MASTER_CSV,
        f'{SINGLE_DETAIL_CSV}\n"a\n,b",2\n1,9,1,202001,202003,,5,\n',
    ),
    make_delivery(8, SINGLE_MASTER_CSV, SINGLE_DETAIL_CSV, 2, 2),
    make_delivery(9, SINGLE_MASTER_CSV, SINGLE_DETAIL_CSV, 1, 0),
    make_delivery(10, SINGLE_MASTER_CSV, f"{DETAIL_HEADER}\n1,09,1,202013,202003,,5\n"),
    make_delivery(11, SINGLE_MASTER_CSV, f"{DETAIL_HEADER}\n1,9,2,202001,202003,,5\n"),
    make_delivery(
        12, f"{MASTER_HEADER}\n,1,,,\n", f"{DETAIL_HEADER}\n1,,1,202001,202003,,5\n"
    ),
    make_delivery(13, SINGLE_MASTER_CSV, f"{DETAIL_HEADER}\n1,9,1, 202001,202003,,5\n"),
    make_delivery(14, MASTER_HEADER, f"{DETAIL_HEADER}\n", 0, 0),
    make_delivery(15, "", "\n"),
]

EDGE_CASE_TABLES = {
    "raw_master": MASTER,
    "raw_detail": DETAIL,
    "next_master": NEXT_MASTER,
    "next_detail": NEXT_DETAIL,
    "csv_deliveries": DELIVERIES,
}
