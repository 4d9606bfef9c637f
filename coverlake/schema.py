"""Schemas of the two source tables, with the column types declared by the source.

On each lookup, the source stores a new *version* of a person (a master row) along with the full
list of that person's insured *periods* (detail rows). Commonly used columns:

``so_so_bhxh``              insurance book number, which identifies the person
``nld_id``                  technical id of the worker
``master_id``               id of the version that a period belongs to
``tu_thang``, ``den_thang`` start and end month of a period, ``yyyyMM``, both inclusive
``ma_don_vi``               employer code
``muc_luong``               monthly salary

Exports store values as strings, which may not conform to the declared type.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class KeyType:
    """An integer key that identifies a row or a worker."""


@dataclass(frozen=True)
class TimeType:
    """A UTC timestamp with microsecond precision."""


@dataclass(frozen=True)
class TextType:
    """A string of at most ``length`` code points, or unbounded if ``length`` is ``None``."""

    length: int | None


@dataclass(frozen=True)
class NumberType:
    """A fixed-precision decimal. Comma thousands separators are allowed only if ``grouped``."""

    precision: int
    scale: int = 0
    grouped: bool = False


DeclaredType = KeyType | TimeType | TextType | NumberType

KEY = KeyType()
TIME = TimeType()
FLAG = NumberType(1)
COUNT = NumberType(5)
RATIO = NumberType(10, 4)
AMOUNT = NumberType(19, 4, grouped=True)

# Valid year range for periods. Jobs take the last year as a parameter and never read the system
# clock, so reprocessing an old export gives the same result.
FIRST_YEAR = 1960
LAST_YEAR = 2026

# The columns of a master export with their declared types, in export order.
MASTER_COLUMNS: dict[str, DeclaredType] = {
    "id": KEY,
    "nld_id": KEY,
    "so_so_bhxh": TextType(50),
    "thang_bd": TextType(20),
    "thang_kt": TextType(20),
    "tt_tg_bhxh": TextType(200),
    "dt_tg_bhxh": TextType(200),
    "nam_tg_bhxh": COUNT,
    "thang_tg_bhxh": COUNT,
    "nam_tg_bhxh_bb": COUNT,
    "thang_tg_bhxh_bb": COUNT,
    "tt_tg_bhtn": TextType(200),
    "dt_tg_bhtn": TextType(200),
    "nam_tg_bhtn": COUNT,
    "thang_tg_bhtn": COUNT,
    "tt_tg_bhyt": TextType(200),
    "dt_tg_bhyt": TextType(200),
    "nam_tg_bhyt": COUNT,
    "thang_tg_bhyt": COUNT,
    "nam_no_bhxh": COUNT,
    "thang_no_bhxh": COUNT,
    "nam_no_bhtn": COUNT,
    "thang_no_bhtn": COUNT,
    "tt_tg_bh": TextType(200),
    "dt_tg_bh": TextType(200),
    "tu_thang_dvi": TextType(20),
    "den_thang_dvi": TextType(20),
    "den_thang_httt": TextType(20),
    "den_thang_bhtn": TextType(20),
    "thang_bd_lt": TextType(20),
    "thang_kt_lt": TextType(20),
    "so_thang_lt": COUNT,
    "is_errors": FLAG,
    "nghi_viec": FLAG,
    "is_continue": FLAG,
    "truy_dong": FLAG,
    "den_ngay": TextType(20),
    "ma_cd": TextType(50),
    "ma_nhh": TextType(50),
    "dd_ma_don_vi": TextType(50),
    "dd_thang_dong_den_xh": TextType(20),
    "dd_ty_le_no_bhxh": RATIO,
    "dd_thang_dong_den_yt": TextType(20),
    "dd_ty_le_no_bhyt": RATIO,
    "dd_thang_dong_den_tn": TextType(20),
    "dd_ty_le_no_bhtn": RATIO,
    "dd_thang_dong_den_tnld": TextType(20),
    "dd_ty_le_no_tnld": RATIO,
    "raw_response": TextType(None),
    "created_at": TIME,
}

# The columns of a detail export with their declared types, in export order.
DETAIL_COLUMNS: dict[str, DeclaredType] = {
    "id": KEY,
    "master_id": KEY,
    "nld_id": KEY,
    "dot_phat_sinh": TextType(50),
    "tu_thang": TextType(20),
    "den_thang": TextType(20),
    "ma_don_vi": TextType(50),
    "ten_don_vi": TextType(500),
    "loai_dt": TextType(50),
    "loai": COUNT,
    "pa": TextType(50),
    "don_vi_tinh": TextType(50),
    "ma_nt": TextType(20),
    "chuc_danh_cv": TextType(200),
    "chuc_danh_cv_pre": TextType(200),
    "noi_lam_viec": TextType(500),
    "noi_dung": TextType(1000),
    "muc_luong": AMOUNT,
    "muc_luong_tn": AMOUNT,
    "muc_luong_bhyt": AMOUNT,
    "muc_luong_pc": AMOUNT,
    "muc_luong_bs": AMOUNT,
    "muc_luong_nld": AMOUNT,
    "muc_luong_nsnn": AMOUNT,
    "muc_luong_hs": AMOUNT,
    "muc_luong_tt": AMOUNT,
    "hs_luong": RATIO,
    "pc_chuc_vu": RATIO,
    "pc_tham_nien": RATIO,
    "pc_nghe": RATIO,
    "pc_khu_vuc": RATIO,
    "pc_khac": RATIO,
    "pc_tai_cu": RATIO,
    "hs_tn": RATIO,
    "hs_ng": RATIO,
    "hs_tc": RATIO,
    "tyle_bhxh": RATIO,
    "tyle_bhyt": RATIO,
    "tyle_bhtn": RATIO,
    "tyle_tudv": RATIO,
    "tyle_httt": RATIO,
    "tyle_odts": RATIO,
    "tyle_tnld": RATIO,
    "tyle_nsnn": RATIO,
    "dk1": FLAG,
    "dk2": FLAG,
    "dk3": FLAG,
    "dk4": FLAG,
    "dk5": FLAG,
    "dk6": FLAG,
    "is_bhxh": FLAG,
    "is_bhxh_bb": FLAG,
    "is_bhtn": FLAG,
    "is_bhyt": FLAG,
    "is_bhxh2": FLAG,
    "is_bhtn2": FLAG,
    "is_error": FLAG,
    "is_tr": FLAG,
    "is_bonus": FLAG,
    "ml_tc": FLAG,
    "ghi_chu": TextType(500),
    "kiem_tra": COUNT,
    "so_thang": COUNT,
    "ma_khoi_tk": TextType(50),
    "ty_le_dong": RATIO,
    "muc_dong": AMOUNT,
    "luong_chinh": AMOUNT,
    "chuc_danh_nlv": TextType(200),
    "phuong_thuc": TextType(50),
    "phuong_thuc_dong": TextType(50),
    "muc_luong_pre": AMOUNT,
    "muc_luong_pc_pre": AMOUNT,
    "muc_luong_bs_pre": AMOUNT,
    "hs_luong_pre": RATIO,
    "pc_chuc_vu_pre": RATIO,
    "pc_tham_nien_pre": RATIO,
    "pc_nghe_pre": RATIO,
    "pc_khu_vuc_pre": RATIO,
    "pc_khac_pre": RATIO,
    "pc_tai_cu_pre": RATIO,
    "luong_chinh_pre": AMOUNT,
    "created_at": TIME,
}

DECLARED_COLUMNS = {"master": MASTER_COLUMNS, "detail": DETAIL_COLUMNS}

# Columns that the source declares as NOT NULL.
NOT_NULL_COLUMNS = {
    "master": ("id", "nld_id", "created_at"),
    "detail": ("id", "master_id", "nld_id", "created_at"),
}

# A file is rejected if any of these columns is missing.
REQUIRED_COLUMNS = {
    "master": ("id", "nld_id", "created_at"),
    "detail": ("id", "master_id", "nld_id", "tu_thang", "den_thang", "created_at"),
}

# Additional columns that are optional in Bronze but required by Silver and Gold.
REPORTING_COLUMNS = {"master": ("so_so_bhxh",), "detail": ("ma_don_vi", "muc_luong")}
