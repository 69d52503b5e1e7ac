"""Templates for the license scan: whole license texts, their standard notices, and the usual ways to name them."""

from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.frames import literal_table

# Many open-source notices also begin with this phrase, so it is only a fallback for texts that match nothing else.
PROPRIETARY_NOTICE = ("Proprietary", "All rights reserved")

# The SPDX prefix, full name and versions of each GNU license.
GNU_LICENSES = (
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2", "2.1", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
)
GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)

# Creative Commons license conditions, their valid combinations, and license versions.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Standard notices for the remaining licenses.
NOTICES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("MIT", "under the MIT License"),
    ("MIT", "terms of the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# The AGPL terms match GPL-3.0 except for the license name and this clause at the start of section 13.
AGPL_NETWORK_CLAUSE = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of "
    "this License, if you modify the Program, your modified version must prominently offer all users interacting with "
    "it remotely through a computer network (if your version supports such interaction) an opportunity to receive the "
    "Corresponding Source of your version by providing access to the Corresponding Source from a network server at no "
    "charge, through some standard or customary means of facilitating copying of software. This Corresponding Source "
    "shall include the Corresponding Source for any work covered by version 3 of the GNU General Public License that "
    "is incorporated pursuant to the following paragraph."
)


def get_license_texts() -> dict[str, str]:
    """Return the texts of common licenses, keyed by SPDX identifier."""
    folder = files("tickbars.llm") / "license_texts"
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in folder.iterdir()
    }
    terms = (
        texts["GPL-3.0"]
        .partition("TERMS AND CONDITIONS")[2]
        .replace("GNU General", "GNU Affero General")
    )
    texts["AGPL-3.0"] = terms.replace(
        "13. Use with the GNU Affero General Public License.", AGPL_NETWORK_CLAUSE
    )
    return dict(sorted(texts.items()))


def iter_notices() -> Iterator[tuple[str, str]]:
    """Yield a (license ID, notice text) pair for every known notice variant."""
    yield from NOTICES
    for family, name, versions in GNU_LICENSES:
        for version in versions:
            notices = (
                GNU_NOTICE.format(name=name, version=version),
                f"{name}, version {version}",
                f"{name} v{version}",
            )
            yield from ((f"{family}-{float(version)}", notice) for notice in notices)
    for kind in CC_KINDS:
        long_name = "-".join(CC_CONDITIONS[condition] for condition in kind.split("-"))
        for version in CC_VERSIONS:
            for name in (
                f"CC {kind}",
                f"Creative Commons {long_name}",
                f"creativecommons.org/licenses/{kind}/",
            ):
                yield f"CC-{kind}-{version}", f"{name} {version}"


def standard_templates(spark: SparkSession) -> DataFrame:
    """Build templates (`license`, `text`, `last_resort`) for the texts, notices and SPDX tags of common licenses."""
    rows = [*get_license_texts().items(), *iter_notices()]
    rows += [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in sorted(dict(rows))
    ]
    templates = literal_table(
        spark, [*rows, PROPRIETARY_NOTICE], "license string, text string"
    )
    return templates.withColumn(
        "last_resort", F.col("license") == PROPRIETARY_NOTICE[0]
    )


def load_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Load one template per `<license ID>.txt` file in `folder`, following the SPDX license list layout."""
    texts = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    return texts.selectExpr(
        r"regexp_replace(_metadata.file_name, r'\.txt$', '') AS license",
        "value AS text",
    )
