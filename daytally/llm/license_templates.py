"""Licence families and the names and standard notices that identify them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN = "unknown"

# Usage categories, from most to least permissive.
USAGES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)

# Public names and notices of each licence, keyed by (usage, family).
_LICENSES = {
    ("public-domain", "public-domain"): {
        "CC0-1.0": ["CC0 1.0", "Creative Commons Zero", "CC0 Public Domain Dedication"],
        "Unlicense": [
            "This is free and unencumbered software released into the public domain."
        ],
    },
    ("permissive", "mit"): {
        "MIT": [
            "MIT License",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction.",
        ],
    },
    ("permissive", "bsd"): {
        "BSD": [
            "BSD License",
            "BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met.",
        ],
        "BSD-2-Clause": ["BSD 2-Clause"],
        "BSD-3-Clause": ["BSD 3-Clause"],
    },
    ("permissive", "isc"): {
        "ISC": [
            "ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted.",
        ],
    },
    ("permissive", "apache"): {
        "Apache": ["Apache License"],
        "Apache-2.0": [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache-2.0",
        ],
    },
    ("permissive", "cc-by"): {
        "CC-BY": ["Creative Commons Attribution License", "CC BY license", "CC BY 3.0"],
        "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    },
    ("copyleft", "cc-by-sa"): {
        "CC-BY-SA": [
            "CC BY-SA",
            "CC BY-SA 3.0",
            "Creative Commons Attribution-ShareAlike",
        ],
        "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    },
    ("copyleft", "mpl"): {
        "MPL": ["Mozilla Public License"],
        "MPL-2.0": ["Mozilla Public License, v. 2.0", "MPL-2.0"],
    },
    ("copyleft", "lgpl"): {
        "LGPL": ["GNU Lesser General Public License", "GNU LGPL"],
        "LGPL-2.1": ["LGPL-2.1", "GNU Lesser General Public License, version 2.1"],
        "LGPL-3.0": ["LGPL-3.0", "GNU Lesser General Public License, version 3"],
    },
    ("copyleft", "gpl"): {
        "GPL": ["GNU General Public License", "GNU GPL"],
        "GPL-2.0": ["GPL-2.0", "GPLv2", "GNU General Public License, version 2"],
        "GPL-3.0": ["GPL-3.0", "GPLv3", "GNU General Public License, version 3"],
    },
    ("copyleft", "agpl"): {
        "AGPL": ["GNU Affero General Public License", "GNU AGPL"],
        "AGPL-3.0": ["AGPL-3.0", "GNU Affero General Public License, version 3"],
    },
    ("no-derivatives", "cc-by-nd"): {
        "CC-BY-ND": [
            "CC BY-ND",
            "CC BY-ND 3.0",
            "Creative Commons Attribution-NoDerivatives",
        ],
        "CC-BY-ND-4.0": [
            "CC BY-ND 4.0",
            "Creative Commons Attribution-NoDerivatives 4.0",
        ],
    },
    ("non-commercial", "cc-by-nc"): {
        "CC-BY-NC": [
            "CC BY-NC",
            "CC BY-NC 3.0",
            "Creative Commons Attribution-NonCommercial",
        ],
        "CC-BY-NC-4.0": [
            "CC BY-NC 4.0",
            "Creative Commons Attribution-NonCommercial 4.0",
        ],
        "CC-BY-NC-ND": [
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ],
        "CC-BY-NC-SA": [
            "CC BY-NC-SA",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
        ],
    },
    ("reserved", "proprietary"): {
        "proprietary": [
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ],
    },
}

# Format strings for notices that contain a licence name.
NOTICE_FORMATS = (
    "{}",
    "License: {}",
    "{} license",
    "SPDX-License-Identifier: {}",
    "Licensed under the {}.",
    "Released under {}.",
    "This work is licensed under a {} International License.",
    "Text is available under the {}; additional terms may apply.",
    "Distributed under the terms of the {}. See the LICENSE file for details.",
    "Copyright (c) 2020 the authors. All rights reserved. Use is governed by the {}.",
    "Licensed under the {}; you may not use this file except in compliance with the License.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version.",
)

# Hard negatives: licences outside the families above, and sentences that only resemble a notice.
OTHER_LICENSE_NAMES = (
    "Boost Software License, Version 1.0",
    "Eclipse Public License 2.0",
    "European Union Public License",
    "Open Government License 3.0",
    "General Terms of Use, version 2",
    "Community License 4.0",
    "same license as the project",
    "Anglers must carry a valid license at all times.",
    "The general public has a right to know.",
    "She studied at MIT and now maintains the Apache web server on GNU and BSD systems.",
    "All seats are reserved, and the rights to the film were sold.",
    "A creative use of the commons, sent by mail with a CC to all.",
    "The software is provided as is, without warranty of any kind, express or implied.",
)


class LicenseTemplate(NamedTuple):
    """A text that identifies a licence: a full sentence if it ends with ".", otherwise a name."""

    usage: str
    family: str
    license: str
    text: str


def _build_templates() -> Iterator[LicenseTemplate]:
    for (usage, family), licenses in _LICENSES.items():
        for name, texts in licenses.items():
            yield from (LicenseTemplate(usage, family, name, text) for text in texts)


TEMPLATES = tuple(_build_templates())
