"""Notice templates for detecting common licenses."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# The customary one-line notices of each license, and the opening words of its standard header.
_NOTICES = (
    ("CC0-1.0", "public_domain", "CC0 1.0 Universal"),
    (
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("MIT", "permissive", "under the MIT License"),
    (
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache-2.0", "permissive", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "permissive", "under the Apache 2.0 License"),
    ("BSD", "permissive", "under the BSD License"),
    (
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    (
        "MPL-2.0",
        "copyleft",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("All-Rights-Reserved", "proprietary", "All rights reserved"),
)

# Standalone titles, and halves of opening sentences that are too short to match in full if one word changes.
_PHRASES = (
    ("CC0-1.0", "public_domain", ("CC0 1.0", "Creative Commons Zero")),
    (
        "Unlicense",
        "public_domain",
        (
            "The Unlicense",
            "This is free and unencumbered",
            "unencumbered software released into the public domain",
        ),
    ),
    (
        "MIT",
        "permissive",
        ("MIT License", "MIT Licence", "MIT licensed", "licensed under MIT"),
    ),
    (
        "BSD",
        "permissive",
        (
            "BSD License",
            "BSD Licence",
            "Redistribution and use in source and binary forms",
        ),
    ),
    (
        "BSD",
        "permissive",
        (
            "with or without modification, are permitted provided that the following conditions",
        ),
    ),
    (
        "BSD",
        "permissive",
        tuple(text for n in "234" for text in (f"BSD {n}-Clause", f"{n}-Clause BSD")),
    ),
    (
        "ISC",
        "permissive",
        (
            "ISC License",
            "Permission to use, copy, modify, and/or distribute this software",
        ),
    ),
    ("ISC", "permissive", ("for any purpose with or without fee is hereby granted",)),
)

_MIT_HEADER = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_BSD_HEADER = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_ISC_HEADER = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE_HEADER = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

_HEADERS = (
    ("MIT", "permissive", _MIT_HEADER),
    ("Apache-2.0", "permissive", _APACHE_HEADER),
    ("BSD", "permissive", _BSD_HEADER),
    ("ISC", "permissive", _ISC_HEADER),
    ("MPL-2.0", "copyleft", _MPL_HEADER),
    ("Unlicense", "public_domain", _UNLICENSE_HEADER),
)

# Versioned software licenses: (code, name, category, versions).
_VERSIONED = (
    ("Apache", "Apache License", "permissive", ("1.0", "1.1", "2.0")),
    ("MPL", "Mozilla Public License", "copyleft", ("1.0", "1.1", "2.0")),
    ("GPL", "GNU General Public License", "copyleft", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", "copyleft", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", "copyleft", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", "copyleft", ("3.0",)),
)

# Creative Commons licenses: (code, name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return one template for each standard wording of the common software and content licenses."""
    templates = [*_NOTICES, *_HEADERS]
    templates += [
        (license_id, category, text)
        for license_id, category, texts in _PHRASES
        for text in texts
    ]
    for code, name, category, versions in _VERSIONED:
        for version in versions:
            templates += [
                (f"{code}-{version}", category, text)
                for text in _build_template_texts(code, name, version)
            ]
    for code, name, category in _CREATIVE_COMMONS:
        for version in _CREATIVE_COMMONS_VERSIONS:
            titles = (f"under CC {code}", f"CC {code}", f"Creative Commons {name}")
            titles += (f"Creative Commons {name.replace('NoDerivatives', 'NoDerivs')}",)
            templates += [
                (f"CC-{code}-{version}", category, f"{title} {version}")
                for title in titles
            ]
    templates += [
        (name, category, f"SPDX-License-Identifier: {name}")
        for name, category, _ in templates
    ]
    rows = [
        dict(zip(("license", "category", "text"), template))
        for template in dict.fromkeys(templates)
    ]
    template_array = F.from_json(
        F.lit(json.dumps(rows)),
        "ARRAY<STRUCT<license STRING, category STRING, text STRING>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(template_array))


def _build_template_texts(code: str, name: str, version: str) -> list[str]:
    """Return the title variants for one software license version, plus the header for GNU licenses."""
    if not name.startswith("GNU"):
        titles = [
            f"{name}, Version {version}",
            f"{name} v{version}",
            f"{name}, v. {version}",
            f"{name} {version}",
        ]
        return [
            *titles,
            f"{code} {version} License",
            f"License: {code} {version}",
            f"licensed under {code} {version}",
        ]
    short_version = version.removesuffix(".0")
    return [
        *(f"{name}{separator}{short_version}" for separator in (", version ", " v")),
        f"{code}-{version}",
        f"{code}v{short_version}",
        f"{code} v{short_version}",
        f"under the {name}, version {short_version}",
        f"the {name} as published by the Free Software Foundation, either version {short_version} of the License",
        _GNU_HEADER.format(name=name, version=short_version),
    ]
