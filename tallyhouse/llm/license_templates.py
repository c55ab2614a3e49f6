"""Common licence notices, used as the default templates for the licence scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Title and versions of each GNU licence, keyed by SPDX identifier prefix.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
# Creative Commons licence conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# Names of the other licences as used in one-line notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
}
_ONE_LINE_NOTICES = [
    "Licensed under {}.",
    "This work is released under {}.",
    "This software is distributed under the terms of {}.",
]

# Title lines of licences whose full text is too long to use as a template.
_LICENSE_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "CC0-1.0": "Creative Commons Legal Code, CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# Standard licence headers or, for short licences, the grant and its conditions.
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the
    distribution. {} This software is provided by the copyright holders and contributors "as is"
    and any express or implied warranties, including, but not limited to, the implied warranties of
    merchantability and fitness for a particular purpose are disclaimed. In no event shall the
    copyright holder or contributors be liable for any direct, indirect, incidental, special,
    exemplary, or consequential damages (including, but not limited to, procurement of substitute
    goods or services; loss of use, data, or profits; or business interruption) however caused and
    on any theory of liability, whether in contract, strict liability, or tort (including
    negligence or otherwise) arising in any way out of the use of this software, even if advised of
    the possibility of such damage."""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {title} as published by the Free Software Foundation, either version {version} of the License,
    or (at your option) any later version. This program is distributed in the hope that it will be
    useful, but without any warranty; without even the implied warranty of merchantability or
    fitness for a particular purpose. See the {title} for more details. You should have received a
    copy of the {title} along with this program."""
_LICENSE_HEADERS = {
    ALL_RIGHTS_RESERVED: "All rights reserved.",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at. Unless
        required by applicable law or agreed to in writing, software distributed under the License
        is distributed on an "as is" basis, without warranties or conditions of any kind, either
        express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "BSD-2-Clause": _BSD_GRANT.format(""),
    "BSD-3-Clause": _BSD_GRANT.format(_BSD_ENDORSEMENT),
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. The software is provided "as is" and the author disclaims all
        warranties with regard to this software including all implied warranties of merchantability
        and fitness. In no event shall the author be liable for any special, direct, indirect, or
        consequential damages or any damages whatsoever resulting from loss of use, data or
        profits.""",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. The Software is provided "as is", without warranty of any kind,
        express or implied, including but not limited to the warranties of merchantability, fitness
        for a particular purpose and noninfringement. In no event shall the authors or copyright
        holders be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the Software or the
        use or other dealings in the Software.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
}


def default_templates(spark: SparkSession) -> DataFrame:
    """Return templates as `license` (SPDX identifier) and `text`. Most licences have several."""
    license_names = dict(_LICENSE_NAMES)
    templates = [*_LICENSE_HEADERS.items(), *_LICENSE_TITLES.items()]
    for prefix, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            license_id = f"{prefix}-{version}"
            license_names[license_id] = [
                f"the {title}, version {version}",
                f"the {prefix} v{version}",
            ]
            templates.append(
                (license_id, _GNU_HEADER.format(title=title, version=version))
            )
    for kind in _CC_KINDS:
        condition_names = "-".join(
            _CC_CONDITIONS[condition] for condition in kind.split("-")
        )
        long_name = f"a Creative Commons {condition_names} 4.0 International License"
        license_names[f"CC-{kind}-4.0"] = [f"CC {kind} 4.0", long_name]
    for license_id, aliases in license_names.items():
        templates.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        for notice in _ONE_LINE_NOTICES:
            templates += [(license_id, notice.format(name)) for name in aliases]

    licenses, texts = (F.lit(list(column)) for column in zip(*templates))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.arrays_zip(licenses, texts)).alias("license", "text")
    )
