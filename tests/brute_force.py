"""Single-machine reference implementations used to verify the Spark results."""

import csv
import hashlib
import math
import re
from dataclasses import dataclass
from fnmatch import fnmatchcase

import numpy as np
import pandas as pd

from panelstats.columns import TARGET, TEXT_COLUMNS, TOTALS_COLUMNS
from panelstats.functions.csv_text import NULL_TOKENS


@dataclass
class ReferenceRidge:
    """Ridge regression fitted directly on the training rows; ordinary least squares at alpha 0."""

    train: pd.DataFrame
    features: list[str]
    alpha: float = 1.0
    target: str = TARGET

    def __post_init__(self):
        self.median = self.train[list(self.features)].dropna(axis=1, how="all").median()
        imputed_df = self.train[self.median.index].fillna(self.median)
        self.mean, self.scale = imputed_df.mean(), imputed_df.std(ddof=0).where(
            imputed_df.nunique() > 1, 1
        )
        x = self.matrix(self.train)
        y = self.train[self.target].to_numpy()
        penalty = math.sqrt(self.alpha) * np.eye(x.shape[1])
        self.intercept = y.mean()
        y_augmented = np.concatenate([y - y.mean(), np.zeros(len(penalty))])
        self.coefficients = np.linalg.lstsq(
            np.vstack([x, penalty]), y_augmented, rcond=1e-9
        )[0]

    def matrix(self, df: pd.DataFrame) -> np.ndarray:
        imputed_df = df[self.median.index].astype(float).fillna(self.median)
        return ((imputed_df - self.mean) / self.scale).to_numpy(float)

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return self.intercept + self.matrix(df) @ self.coefficients

    def residuals(self, df: pd.DataFrame) -> np.ndarray:
        return df[self.target].to_numpy() - self.predict(df)

    def mae(self, df: pd.DataFrame) -> float:
        return np.abs(self.residuals(df)).mean()

    def rmse(self, df: pd.DataFrame) -> float:
        return math.sqrt(np.square(self.residuals(df)).mean())

    def r2(self, df: pd.DataFrame) -> float:
        return 1 - self.rmse(df) ** 2 / df[self.target].var(ddof=0)


def split_train_test(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df["split"] == "train"], df[df["split"] == "test"]


def assign_folds(df: pd.DataFrame, keys: list[str]) -> np.ndarray:
    hash_inputs = (
        "|".join(["fold", *map(str, key)]) for key in df[keys].itertuples(index=False)
    )
    return np.array(
        [
            int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 5
            for text in hash_inputs
        ]
    )


def to_tuples(df: pd.DataFrame) -> list[tuple]:
    """Return the DataFrame's rows as tuples, with None for missing values."""
    return list(
        df.astype(object).where(df.notna(), None).itertuples(index=False, name=None)
    )


def read_downloaded_files(data_dir: str) -> dict[str, list[tuple[int, str]]]:
    """Return the numbered lines of each file in the packed download, keyed by file name."""
    lines_df = pd.read_parquet(f"{data_dir}/snapshot_lines.parquet").sort_values(
        "line_no"
    )
    return {
        file_name: to_tuples(file_df[["line_no", "line"]].dropna())
        for file_name, file_df in lines_df.groupby("file_name")
    }


def read_totals_files(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Parse the totals files with the ``csv`` module and return valid records and rejected lines."""
    records, rejected = [], []
    for file_name, lines in read_downloaded_files(data_dir).items():
        if not (lines and fnmatchcase(file_name, "Player Totals*.csv")):
            continue
        header = tuple(next(csv.reader([lines[0][1].removeprefix("\N{BOM}")])))
        for line_no, text in lines[1:]:
            fields = next(csv.reader([text]))
            cells = [None if field in NULL_TOKENS else field for field in fields]
            invalid_columns = [
                column
                for column, cell in zip(TOTALS_COLUMNS, cells)
                if not _is_valid_cell(column, cell)
            ]
            if not text:
                continue
            if header != TOTALS_COLUMNS:
                rejected.append((file_name, line_no, "header", None, text))
            elif len(cells) != len(TOTALS_COLUMNS):
                rejected.append((file_name, line_no, "field_count", None, text))
            elif invalid_columns:
                rejected.append(
                    (file_name, line_no, "number", invalid_columns[0], text)
                )
            else:
                records.append((file_name, *map(_parse_cell, TOTALS_COLUMNS, cells)))
    return records, rejected


def _is_valid_cell(column: str, cell: str | None) -> bool:
    if cell is None or column in TEXT_COLUMNS:
        return True
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell):
        return False
    return math.isfinite(float(cell)) and (
        column != "season" or float(cell).is_integer()
    )


def _parse_cell(column: str, cell: str | None):
    if cell is None or column in TEXT_COLUMNS:
        return cell
    return int(float(cell)) if column == "season" else float(cell)
