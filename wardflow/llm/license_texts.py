"""Notices by which texts state a licence, as pairs of licence name (SPDX) and notice.

Words in braces tell a licence from its relatives: they must stand in a text exactly so, one after another.
The full texts of licences are in the folder ``license_files``.
"""

from __future__ import annotations

from pkgutil import get_data

# Names by which short statements call a licence.
_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause License"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 License", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal"),
    "Unlicense": ("Unlicense",),
}
_FAMILY = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_VERSIONS = [("GPL", "1.0"), ("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_OPENINGS = ("Licensed under the", "Released under the", "This work is licensed under the", "is available under the terms of the")


def _stated(name: str, called: str) -> list[tuple[str, str]]:
    return [(name, f"{opening} {{{called}}}") for opening in _OPENINGS]


def _gnu(short: str, version: str) -> list[tuple[str, str]]:
    """Statements and file headers of a GNU licence, for one version and for later ones too."""
    family, name, brief = _FAMILY[short], f"{short}-{version}", version.removesuffix(".0")
    found = []
    for v in {brief, version}:
        for called in (f"{family}, version {v}", f"{family} v{v}", f"{family} {v}", f"{short} version {v}", f"{short} v{v}", f"{short}v{v}", f"{short} {v}"):
            found += _stated(name, called)
            for later in ("or later", "or any later version", "or (at your option) any later version"):
                found += _stated(f"{name}-or-later", f"{called} {later}")
    begin = f"This program is free software; you can redistribute it and/or modify it under the terms of the {{{family}}}"
    end = f"""This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {family} for more details."""
    by = "as published by the Free Software Foundation"
    return [*found,
            (name, f"{begin} {by}; {{version {brief} of the License}}. {end}"),
            (name, f"{begin[:-1]} version {brief}}} {by}. {end}"),
            (f"{name}-or-later", f"{begin} {by}; either {{version {brief} of the License}}, or (at your option) {{any later version}}. {end}")]


def _commons(short: str, version: str) -> list[tuple[str, str]]:
    """Statements of a Creative Commons licence; older versions write some names in another way."""
    name, found = f"CC-{short}-{version}", []
    long = _COMMONS[short]
    for called in {long, long.replace("NonCommercial", "Noncommercial"), long.replace("ShareAlike", "Share Alike"),
                   long.replace("NoDerivatives", "NoDerivs"), long.replace("NoDerivatives", "No Derivative Works")}:
        kind = {"4.0": " International", "3.0": " Unported"}.get(version, "")
        found += [(name, f"This work is licensed under a {{Creative Commons {called} {version}}}{kind} License."),
                  (name, f"Licensed under the {{Creative Commons {called} {version}}}{kind} License."),
                  (name, f"""By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
conditions of this {{Creative Commons {called} {version}}}{kind} Public License""")]
    return [*found, (name, f"Licensed under {{CC {short} {version}}}."), (name, f"Released under {{CC {short} {version}}}."),
            (name, f"This work is licensed under {{CC {short} {version}}}.")]


# Where the title of a full text ends, which must stand in a text as it is.
_TITLES = {"Apache-2.0": "", "GPL-1.0": "February 1989", "GPL-2.0": "June 1991", "GPL-3.0": "29 June 2007", "LGPL-2.0": "June 1991",
           "LGPL-2.1": "February 1999", "LGPL-3.0": "29 June 2007", "MPL-1.1": "", "MPL-2.0": "", "CC0-1.0": "",
           "GFDL-1.2": "November 2002", "GFDL-1.3": "3 November 2008", "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0 International"}


def full_texts() -> list[tuple[str, str]]:
    """The full texts of licences, read from this package."""
    found = []
    for name, title in _TITLES.items():
        text = get_data("wardflow.llm", f"license_files/{name}.txt").decode()
        if title:
            before, after = text.split(title, 1)
            text = f"{{{before}{title}}}{after}"
        found.append((name, text))
    return found


NOTICES = [
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("Apache-2.0", """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""),
    ("MIT", "Released under the {MIT License}."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("GPL-3.0", "This work is licensed under the {GNU General Public License, version 3}."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
{GNU General Public License} as published by the Free Software Foundation, either {version 3 of the License}, or (at your
option) {any later version}. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
License for more details."""),
    ("CC-BY-4.0", "Licensed under {CC BY 4.0}."),
    ("CC-BY-SA-4.0", "Licensed under {CC BY-SA 4.0}."),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC-BY-4.0", "This work is licensed under a {Creative Commons Attribution 4.0} International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0} International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0} International License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
{hereby granted, provided that} the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
{hereby granted. THE SOFTWARE IS PROVIDED} "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. 3. {Neither the name of} the copyright holder nor the names of its contributors may be used to {endorse or
promote products} derived from this software without specific prior written permission."""),
    ("Unlicense", """This is free and unencumbered software {released into the public domain}. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
any purpose, commercial or non-commercial, and by any means."""),
    ("BSL-1.0", """Distributed under the {Boost Software License, Version 1.0}. (See accompanying file LICENSE_1_0.txt or
copy at http://www.boost.org/LICENSE_1_0.txt)"""),
    ("AGPL-3.0", """{GNU AFFERO GENERAL PUBLIC LICENSE Version 3}, 19 November 2007 Copyright (C) 2007 Free Software
Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it
is not allowed."""),
    *(found for name, names in _NAMES.items() for called in names for found in _stated(name, called)),
    *(found for short, version in _VERSIONS for found in _gnu(short, version)),
    *(found for short in _COMMONS for version in ("1.0", "2.0", "2.5", "3.0", "4.0") for found in _commons(short, version)),
]
