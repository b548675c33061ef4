"""Text and name templates for common public licences, labelled with SPDX identifiers.

A match must contain all ``<<key phrases>>`` in its template. A licence mentioned without a known
version is reported by family only, such as ``GPL``.
"""

from collections.abc import Iterator, Sequence

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_WARRANTY_DISCLAIMER = """The software is provided "as is", without warranty of any kind, express or implied,
including but not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the {} be liable for any claim, damages or other liability,
whether in an action of contract, tort or otherwise, arising from, out of or in connection with the
software or the use or other dealings in the software."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

{_WARRANTY_DISCLAIMER.format("authors or copyright holders")}"""

_UNLICENSE = f"""This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.

{_WARRANTY_DISCLAIMER.format("authors")}"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.

{}This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and
fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether
in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of
the use of this software, even if advised of the possibility of such damage."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission.

"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness. In no event shall the
author be liable for any special, direct, indirect, or consequential damages or any damages
whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence
or other tortious action, arising out of or in connection with the use or performance of this
software."""

_APACHE_HEADER = """Licensed under the <<Apache License, Version 2.0>> (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" basis, without warranties or conditions of any kind, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the <<GNU {} Public License>> as published by the Free Software Foundation, either
<<version {} of the License>>, or (at your option) any later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the <<Mozilla Public License,
v. 2.0>>. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# GNU licences as (family, qualifier before "Public License", versions).
_GNU_LICENSES = (
    ("GPL", "General", ("1.0", "2.0", "3.0")),
    ("LGPL", "Library General", ("2.0",)),
    ("LGPL", "Lesser General", ("2.0", "2.1", "3.0")),
    ("AGPL", "Affero General", ("1.0", "3.0")),
)

# Creative Commons licences as (abbreviation, full name). All share the same versions.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Licence families as (family, unambiguous titles, versions).
_FAMILIES = (
    ("MIT", (), ()),
    ("ISC", (), ()),
    ("Zlib", (), ()),
    ("Unlicense", ("under the Unlicense",), ()),
    ("BSD", ("BSD-style License",), ()),
    *(
        (f"BSD-{n}-Clause", (f"BSD {n}-Clause", f"{n}-Clause BSD"), ())
        for n in (2, 3, 4)
    ),
    ("Apache", ("Apache Software License",), ("1.0", "1.1", "2.0")),
    ("MPL", ("Mozilla Public License",), ("1.0", "1.1", "2.0")),
    ("EPL", ("Eclipse Public License",), ("1.0", "2.0")),
    ("BSL-1.0", ("Boost Software License",), ()),
    ("CC0-1.0", ("CC0 1.0", "CC0 License", "under CC0", "Creative Commons Zero"), ()),
    *(
        (family, (family, f"GNU {family}", f"GNU {qualifier} Public License"), versions)
        for family, qualifier, versions in _GNU_LICENSES
    ),
    *(
        (
            f"CC-{abbreviation}",
            (f"CC {abbreviation}", f"Creative Commons {name}"),
            _CC_VERSIONS,
        )
        for abbreviation, full_name in _CREATIVE_COMMONS
        for name in (abbreviation, full_name)
    ),
)

# Identifiers such as "MIT" or "Apache 2.0" are ambiguous alone, so require one of these contexts.
_NAME_FORMATS = (
    "{} License",
    "License: {}",
    "License-Identifier: {}",
    "Licensed under {}",
)


def _generate_name_variants(
    family: str, titles: Sequence[str], versions: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield (identifier, name) pairs for a family and its versions, to match in any sentence."""
    yield from (
        (family, title)
        for title in (*titles, *(fmt.format(family) for fmt in _NAME_FORMATS))
    )
    for version in versions:
        spdx = f"{family}-{version}"
        yield from ((spdx, fmt.format(spdx)) for fmt in (*_NAME_FORMATS, "under {}"))
        for title in (*titles, f"{family} License"):
            full_title = title if title.endswith("License") else f"{title} License"
            yield from (
                (spdx, f"{name}, version {version}") for name in (title, full_title)
            )
            yield spdx, f"version {version} of the {full_title}"


# (licence identifier, template text) pairs.
TEXT_TEMPLATES = (
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("Unlicense", _UNLICENSE),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format(_BSD_THIRD_CLAUSE)),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MOZILLA_HEADER),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    *(
        (f"{family}-{version}", _GNU_HEADER.format(qualifier, version))
        for family, qualifier, versions in _GNU_LICENSES
        for version in versions
    ),
)
NAME_TEMPLATES = sorted(
    {
        (spdx, f"<<{name}>>")
        for family in _FAMILIES
        for spdx, name in _generate_name_variants(*family)
    }
)
TEMPLATES = (*TEXT_TEMPLATES, *NAME_TEMPLATES)
