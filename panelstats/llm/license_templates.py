"""Text templates for detecting common licenses, labelled with their SPDX identifiers."""

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. A match must contain every ``decisive`` phrase verbatim.

    ``grant`` is a substring of the text that is sufficient to identify the license on its own.
    """

    license: str
    text: str
    decisive: tuple[str, ...] = ()
    grant: str = ""


GNU_NAMES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
# Licenses with a full text in ``license_texts``, mapped to their distinguishing titles.
FULL_TEXT_TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
CREATIVE_COMMONS_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# License names as they appear in one-line notices such as "Released under the MIT License".
LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Zlib", "the zlib License"),
    ("Unlicense", "the Unlicense"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (key, f"the {name}, version {version}")
        for key, (name, version) in GNU_NAMES.items()
    ),
    *((f"CC-{code}-4.0", f"CC {code} 4.0") for code in CREATIVE_COMMONS_CODES),
    *(
        (
            f"CC-{code}-4.0",
            f"a Creative Commons {'-'.join(map(CREATIVE_COMMONS_TERMS.get, parts))} 4.0",
        )
        for code in CREATIVE_COMMONS_CODES
        for parts in [code.split("-")]
    ),
]

# Standard license grants and file notices, verbatim from their publishers.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
a copy of the MPL was not distributed with this file, You can obtain one at"""
UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""
GNU_NOTICE_FORMAT = """is free software: you can redistribute it and/or modify it under the terms of the {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

# Disclaimers and other text that follows the grants.
WARRANTY_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
UNLICENSE_DEDICATION = """In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors.
We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law."""
UNLICENSE_LINK = "For more information, please refer to https://unlicense.org"


def _make_exact_template(spdx_id: str, phrase: str) -> LicenseTemplate:
    return LicenseTemplate(spdx_id, phrase, (phrase,))


def _make_grant_template(
    spdx_id: str, grant: str, *sections: str, decisive: tuple[str, ...] = ()
) -> LicenseTemplate:
    return LicenseTemplate(spdx_id, " ".join([grant, *sections]), decisive, grant)


def _load_full_text_template(spdx_id: str, title: str) -> LicenseTemplate:
    """Load a full license text. The grant excludes the appendix, which copies often omit."""
    text = (files(__package__) / "license_texts" / f"{spdx_id}.txt").read_text(
        encoding="utf-8"
    )
    text = text.strip().rstrip(".!>")
    return LicenseTemplate(spdx_id, text, (title,), text.partition(END_OF_TERMS)[0])


TEMPLATES = (
    *(
        _load_full_text_template(spdx_id, title)
        for spdx_id, title in FULL_TEXT_TITLES.items()
    ),
    _make_grant_template(
        "MIT", MIT, WARRANTY_DISCLAIMER.format("AUTHORS OR COPYRIGHT HOLDERS")
    ),
    _make_grant_template("ISC", ISC, ISC_DISCLAIMER),
    _make_grant_template("BSD-2-Clause", BSD_TWO_CLAUSES, BSD_DISCLAIMER),
    _make_grant_template(
        "BSD-3-Clause",
        f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}",
        BSD_DISCLAIMER,
        decisive=("endorse or promote",),
    ),
    LicenseTemplate("Apache-2.0", APACHE_NOTICE, ("Apache License", "2.0")),
    LicenseTemplate("MPL-2.0", MPL_NOTICE, ("Mozilla Public License", "2.0")),
    _make_grant_template(
        "Unlicense",
        UNLICENSE_GRANT,
        UNLICENSE_DEDICATION,
        WARRANTY_DISCLAIMER.format("AUTHORS"),
        UNLICENSE_LINK,
    ),
    *(
        LicenseTemplate(
            key, GNU_NOTICE_FORMAT.format(name, version), (name, f"version {version}")
        )
        for key, (name, version) in GNU_NAMES.items()
    ),
    *(_make_exact_template(key, f"under {name}") for key, name in LICENSE_NAMES),
    *(
        _make_exact_template(key, f"SPDX-License-Identifier: {key}")
        for key in dict(LICENSE_NAMES)
    ),
    _make_exact_template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
