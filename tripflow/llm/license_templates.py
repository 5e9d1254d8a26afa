"""Wording by which files and documents state their license: the whole texts in
``licenses/``, the headers that some of them ask for, and one-line notices.

``TEMPLATES`` maps a name to its wording.  Further wordings of one notice are
numbered after a slash: ``mit-notice/1`` is reported as ``mit-notice``.
"""

from __future__ import annotations

from pathlib import Path

TEXTS = {path.stem: path.read_text("utf-8")
         for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {0}General Public License as published by the Free Software Foundation")
_GNU_VERSION = (
    ", either version {1} of the License, or (at your option) any later version. This program is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}"
    "General Public License for more details.")

HEADERS = {
    "apache-2.0-header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        "to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
        "License for the specific language governing permissions and limitations under the "
        "License."),
    "mpl-2.0-header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/."),
    # Openings that texts of any version or number of clauses share.
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"),
    "gpl": _GNU_HEADER.format(""),
} | {f"{name}-header": (_GNU_HEADER + _GNU_VERSION).format(kind, version)
     for name, kind, version in [
         ("gpl-2.0", "", "2"), ("gpl-3.0", "", "3"), ("agpl-3.0", "Affero ", "3"),
         ("lgpl-2.0", "Library ", "2"), ("lgpl-2.1", "Lesser ", "2.1"), ("lgpl-3.0", "Lesser ", "3")]}

#: Licenses without versions, by the names that notices give them.
_PLAIN = {
    "mit": ["MIT License", "MIT", "Expat License", "X11 License"],
    "isc": ["ISC License", "ISC"],
    "bsd": ["BSD License", "BSD"],
    "bsd-2-clause": ["BSD 2-Clause License", "BSD-2-Clause", "2-Clause BSD License",
                     "Simplified BSD License", "FreeBSD License"],
    "bsd-3-clause": ["BSD 3-Clause License", "BSD-3-Clause", "3-Clause BSD License",
                     "New BSD License", "Modified BSD License", "Revised BSD License"],
    "unlicense": ["Unlicense"],
    "zlib": ["zlib License", "zlib"],
    "ncsa": ["University of Illinois/NCSA Open Source License", "NCSA License"],
    "wtfpl": ["WTFPL"],
}
#: Licenses with versions: their names, and the versions there are.
_VERSIONED = {
    "apache": (["Apache License", "Apache Software License", "Apache"], ["1.0", "1.1", "2.0"]),
    "gpl": (["GNU General Public License", "GNU GPL", "GPL", "General Public License",
             "GNU General Public License (GPL)"], ["1.0", "2.0", "3.0"]),
    "lgpl": (["GNU Lesser General Public License", "GNU Library General Public License",
              "GNU LGPL", "LGPL", "Lesser General Public License",
              "GNU Lesser General Public License (LGPL)"], ["2.0", "2.1", "3.0"]),
    "agpl": (["GNU Affero General Public License", "GNU AGPL", "AGPL",
              "Affero General Public License", "GNU Affero General Public License (AGPL)"],
             ["1.0", "3.0"]),
    "gfdl": (["GNU Free Documentation License", "GNU FDL", "GFDL"], ["1.1", "1.2", "1.3"]),
    "mpl": (["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
    "epl": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "cddl": (["Common Development and Distribution License", "CDDL"], ["1.0", "1.1"]),
    "eupl": (["European Union Public Licence", "European Union Public License", "EUPL"],
             ["1.0", "1.1", "1.2"]),
    "artistic": (["Artistic License"], ["1.0", "2.0"]),
    "bsl": (["Boost Software License", "BSL"], ["1.0"]),
    "ofl": (["SIL Open Font License", "Open Font License", "OFL"], ["1.0", "1.1"]),
    "cc0": (["CC0", "Creative Commons Zero", "CC0 Universal"], ["1.0"]),
} | {
    f"cc-{short.lower()}": ([f"CC {short}", f"Creative Commons {short}", f"Creative Commons {long}",
                             f"Creative Commons {long} License"],
                            ["1.0", "2.0", "2.5", "3.0", "4.0"])
    for short, long in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]}


def _names() -> dict[str, list[str]]:
    """The names of each license, with its version in all usual forms."""
    names = dict(_PLAIN)
    for family, (called, versions) in _VERSIONED.items():
        names[family] = list(called)
        for version in versions:
            forms = [version] + [version[:-2]] * version.endswith(".0")
            names[f"{family}-{version}"] = [
                wording.format(name, form) for name in called for form in forms
                for wording in ("{0}, Version {1}", "{0} {1}", "{0} v{1}", "{0} v. {1}", "{0}v{1}",
                                "Version {1} of the {0}")]
    return names


NOTICES = {f"{license}-notice" + (f"/{i}" if i else ""): f"Licensed under the {name}."
           for license, names in _names().items() for i, name in enumerate(names)}

TEMPLATES = TEXTS | HEADERS | NOTICES
