"""Compute a fingerprint of a run's inputs and settings that is stable across sessions."""

from dataclasses import fields, is_dataclass
from functools import partial
from hashlib import sha256
from types import CodeType, FunctionType, MethodType
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.sizing import get_normalized_plan


def fingerprint(*settings: object) -> str:
    """Return a SHA-256 digest of the settings.

    Values without a stable representation change the digest, which at worst forces a full rerun.
    """
    return sha256(repr(_fingerprint_value(settings)).encode()).hexdigest()


def _fingerprint_value(value: object) -> object:
    match value:
        case DataFrame():
            return _fingerprint_dataframe(value)
        case np.ndarray():
            return sha256(value.tobytes()).hexdigest()
        case tuple() | list():
            return [_fingerprint_value(item) for item in value]
        case partial():
            return _fingerprint_value(
                [value.func, value.args, sorted(value.keywords.items())]
            )
        case MethodType():
            return _fingerprint_value([value.__func__, value.__self__])
        case FunctionType():
            closure_values = [cell.cell_contents for cell in value.__closure__ or ()]
            return _fingerprint_value(
                [value.__qualname__, value.__code__, value.__defaults__, closure_values]
            )
        case CodeType():
            return _fingerprint_value([value.co_code, value.co_consts, value.co_names])
    if is_dataclass(value) and not isinstance(value, type):
        return _fingerprint_value(
            [getattr(value, field.name) for field in fields(value)]
        )
    return value


def _fingerprint_dataframe(df: DataFrame) -> list:
    """Fingerprint the query plan and the paths, sizes and modification times of its input files.

    Data changes in JDBC sources are not detected.
    """
    if files := df.inputFiles():
        listing = df.sparkSession.read.load(list(map(unquote, files)), "binaryFile")
        metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return [get_normalized_plan(df), listing.agg(metadata_hash).first()[0]]
    plan = get_normalized_plan(df)
    return [plan] if "JDBCRelation" in plan else [plan, df.semanticHash()]
