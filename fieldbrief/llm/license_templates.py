"""Text templates for common license statements."""

from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a license."""

    license: str
    category: str
    text: str


# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain permissive weak-copyleft copyleft restricted proprietary".split()
)

SPDX_TAG = "SPDX-License-Identifier:"

# SPDX identifier -> (category, *names that follow "under" in a notice).
_LICENSE_METADATA = {
    "CC0-1.0": ("public-domain", "Creative Commons Zero"),
    "Unlicense": ("public-domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "MIT-0": ("permissive", "the MIT No Attribution License", "the MIT-0 License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-2.0": (
        "weak-copyleft",
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License 2.0",
    ),
    "EPL-2.0": ("weak-copyleft", "the Eclipse Public License 2.0"),
}

# Notices and grant clauses taken from the published license texts.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so"""
_BSD_CONDITION = """Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_NOTICES = {
    "MIT": [f"{_MIT_GRANT}, subject to the following conditions"],
    "MIT-0": [f"{_MIT_GRANT}. The Software"],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies"""
    ],
    "BSD-2-Clause": [f"{_BSD_CONDITION} This software"],
    "BSD-3-Clause": [
        f"""{_BSD_CONDITION} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission"""
    ],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at"""
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at"""
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

# GNU license abbreviation -> (category, full name, versions), followed by the recommended notices.
_GNU_LICENSES = {
    "GPL": ("copyleft", "GNU General Public License", ["2", "3"]),
    "LGPL": ("weak-copyleft", "GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("copyleft", "GNU Affero General Public License", ["3"]),
}
_GNU_TERMS = (
    "under the terms of the {name} as published by the Free Software Foundation,"
)
_GNU_NOTICES = [
    f"{_GNU_TERMS} version {{version}}",
    f"{_GNU_TERMS} either version {{version}}",
    f"""is free software: you can redistribute it and/or modify it {_GNU_TERMS} either version
    {{version}} of the License, or (at your option) any later version""",
]

# Creative Commons versions, and abbreviated terms -> (category, full name).
_CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]
_CC_LICENSES = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}


def build_standard_templates() -> list[LicenseTemplate]:
    """Build the default templates for 39 licenses and "All rights reserved".

    The templates cover short notices, SPDX tags and grant clauses.
    """
    templates = [
        LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved")
    ]
    for spdx_id, (category, *names) in _LICENSE_METADATA.items():
        templates += _wordings(spdx_id, category, names, _NOTICES.get(spdx_id, []))
    for abbrev, (category, name, versions) in _GNU_LICENSES.items():
        for version in versions:
            names = [f"the {name}, version {version}", f"the GNU {abbrev} v{version}"]
            names += [f"the {abbrev}v{version}"]
            notices = [
                notice.format(name=name, version=version) for notice in _GNU_NOTICES
            ]
            notices += [f"licensed under {abbrev}v{version}"]
            templates += _wordings(
                f"{abbrev}-{float(version)}", category, names, notices
            )
    for (terms, (category, name)), version in product(
        _CC_LICENSES.items(), _CC_VERSIONS
    ):
        name = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
        notices = [f"under CC {terms} {version}", f"Creative Commons {name} {version}"]
        templates += _wordings(f"CC-{terms}-{version}", category, [], notices)
    return templates


def _wordings(
    spdx_id: str, category: str, names: list[str], notices: list[str]
) -> list[LicenseTemplate]:
    texts = [f"{SPDX_TAG} {spdx_id}", f"licensed under {spdx_id}", *notices]
    texts += [f"under {name}" for name in names]
    texts += [f"terms of {name}" for name in names if name.startswith("the ")]
    return [LicenseTemplate(spdx_id, category, text) for text in texts]
