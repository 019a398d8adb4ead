"""Text templates for common public licences: grant clauses, standard headers and one-line notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text template. A match must include all `essential` words, such as the licence name and version."""

    license: str
    text: str
    essential: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version."""

# GNU licences as (abbreviation, name, version).
_GNU = (
    ("GPL", "General", "2"),
    ("GPL", "General", "3"),
    ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3"),
    ("AGPL", "Affero General", "3"),
)

# Creative Commons licence abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_templates(
    abbreviation: str, name: str, version: str
) -> list[LicenseTemplate]:
    identifier = f"{abbreviation}-{float(version)}"
    required_words = f"GNU {name} {version}"
    return [
        LicenseTemplate(
            identifier, _GNU_HEADER.format(name=name, version=version), required_words
        ),
        LicenseTemplate(
            identifier,
            f"under the GNU {name} Public License, version {version}",
            required_words,
        ),
    ]


def _build_creative_commons_templates(
    abbreviation: str, name: str, version: str
) -> list[LicenseTemplate]:
    identifier = f"CC-{abbreviation}-{version}"
    return [
        LicenseTemplate(
            identifier,
            f"under CC {abbreviation} {version}",
            f"CC {abbreviation} {version}",
        ),
        LicenseTemplate(
            identifier,
            f"under a Creative Commons {name} {version} License",
            f"Commons {name} {version}",
        ),
    ]


_NOTICE_TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "under the MIT License", "MIT"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("ISC", "under the ISC License", "ISC"),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-2-Clause", "under the BSD 2-Clause License", "BSD 2"),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate("BSD-3-Clause", "under the BSD 3-Clause License", "BSD 3"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache 2"),
    LicenseTemplate("Apache-2.0", "under the Apache License, Version 2.0", "Apache 2"),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla 2"),
    LicenseTemplate(
        "MPL-2.0", "under the Mozilla Public License, version 2.0", "Mozilla 2"
    ),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "under CC0 1.0", "CC0"),
    *(template for variant in _GNU for template in _build_gnu_templates(*variant)),
    *(
        template
        for variant in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for template in _build_creative_commons_templates(*variant, version)
    ),
)

TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *(
        LicenseTemplate(
            identifier, f"SPDX-License-Identifier: {identifier}", identifier
        )
        for identifier in dict.fromkeys(
            template.license for template in _NOTICE_TEMPLATES
        )
    ),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved"),
)
