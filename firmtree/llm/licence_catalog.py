"""Catalog of reference texts for licence scanning, as a table of ``licence`` and ``text``."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.filesystem import require_path

# Licence names used in titles and one-line statements, keyed by SPDX identifier.
NAMES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "Zlib": ("zlib License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# One-line statements follow the template "<subject> <verb> under <article> <name>".
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "the", "a", "the terms of the")


def built_in_licences(spark: SparkSession) -> DataFrame:
    """Return short licence texts (titled and untitled), standard notices and one-line statements."""
    rows = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(
            "utf-8"
        )
        titles = ("", *NAMES[licence], *(f"The {name}" for name in NAMES[licence]))
        rows += ((licence, f"{title}\n{text}") for title in titles)
    for licence, names in NAMES.items():
        rows.append((licence, f"SPDX-License-Identifier: {licence}"))
        rows += (
            (licence, f"{subject} {verb} under {article} {name}")
            for subject in _SUBJECTS
            for verb in _VERBS
            for article in _ARTICLES
            for name in (licence, *names)
            # Normalization strips spaces, so "a GPL" would collide with "AGPL".
            if article != "a" or licence.startswith("CC")
        )
    return spark.createDataFrame(rows, "licence STRING, text STRING").coalesce(1)


def read_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Read additional licence texts from ``<licence>.txt`` files, such as the SPDX licence list."""
    files_df = spark.read.text(
        require_path(spark, folder), wholetext=True, pathGlobFilter="*.txt"
    )
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files_df.select(licence.alias("licence"), F.col("value").alias("text"))
