"""What licenses look like in documents: their full texts, the headers of files, and common wordings.

The texts lie in the folder `licenses`, named by SPDX identifier. Headers and wordings are made from the
licenses' names and versions. A notice without a version has an identifier that says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

#: Common notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
#: What stands before a license's name where it is applied, not only mentioned.
OPENINGS = ("under", "under the", "licensed under the", "under a", "under an", "terms of the", "conditions of the", "subject to the", "license identifier")
#: Also names of systems and institutes; these need a clearer opening where the word license does not follow.
AMBIGUOUS = ("Apache", "BSD", "ISC", "MIT")
CLEAR_OPENINGS = ("licensed under", "released under", "license identifier")
#: Identifier without a version, identifier of a notice that gives none, versions, names.
VERSIONED = [
    ("GPL", "GPL-1.0-or-later", ("1.0", "2.0", "3.0"), ("GNU General Public License", "GNU GPL", "GPL", "GNU General Public License (GPL)")),
    ("LGPL", "LGPL-2.0-or-later", ("2.0", "2.1", "3.0"),
     ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL", "GNU Lesser General Public License (LGPL)")),
    ("AGPL", "LicenseRef-AGPL", ("3.0",), ("GNU Affero General Public License", "GNU AGPL", "AGPL", "GNU Affero General Public License (AGPL)")),
    ("Apache", "LicenseRef-Apache", ("1.1", "2.0"), ("Apache License", "Apache Software License", "Apache")),
    ("MPL", "LicenseRef-MPL", ("1.0", "1.1", "2.0"), ("Mozilla Public License", "MPL", "Mozilla Public License (MPL)")),
]
CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
CC_KINDS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Licenses without versions.
NAMED = {
    "MIT": ("MIT License", "MIT Licence", "MIT", "MIT/X11 License", "MIT (X11) License", "Expat License", "MIT open source license"),
    "ISC": ("ISC License", "ISC"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"),
    "LicenseRef-BSD": ("BSD License", "BSD-style license", "BSD"),
    "CC0-1.0": ("CC0", "Creative Commons Zero", "CC0 1.0", "Creative Commons CC0"),
    "Unlicense": ("Unlicense",),
    "BSL-1.0": ("Boost Software License", "BSL-1.0"),
}
#: Further headers and links.
HEADERS = [
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    ("MIT", "opensource.org/licenses/MIT"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
                "this file except in compliance with the License."),
    ("LicenseRef-BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("MIT", "MIT licensed"),
    ("MIT", "2.0 or MIT license"),
    ("MIT", "2.0 or the MIT license"),
    ("Apache-2.0", "either of Apache License, Version 2.0"),
    ("Apache-2.0", "MIT OR Apache-2.0"),
    ("CC0-1.0", "No rights reserved"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("LicenseRef-All-Rights-Reserved", "Alle Rechte vorbehalten"),
    ("LicenseRef-All-Rights-Reserved", "Todos los derechos reservados"),
    ("LicenseRef-All-Rights-Reserved", "Reservados todos los derechos"),
    ("LicenseRef-All-Rights-Reserved", "Tous droits réservés"),
    ("LicenseRef-Public-Domain", "released into the public domain"),
    ("LicenseRef-Public-Domain", "dedicated to the public domain"),
    ("LicenseRef-Public-Domain", "placed in the public domain"),
]


def applied(license: str, name: str) -> Iterator[tuple[str, str]]:
    unclear = name.startswith(AMBIGUOUS) and "licen" not in name.lower() and "clause" not in name.lower()
    yield from ((license, f"{opening} {name}") for opening in (CLEAR_OPENINGS if unclear else OPENINGS))


def with_version(name: str, version: str) -> Iterator[str]:
    """A license's name with its version, as people write it."""
    for v in {version, version.removesuffix(".0")}:
        yield from (f"{name} version {v}", f"{name} v{v}", f"{name} v. {v}", f"{name} {v}", f"{name} {v} license", f"{name}v{v}", f"{name}{v}",
                    f"{name}, either version {v}", f"version {v} of the {name}")


def wordings() -> Iterator[tuple[str, str]]:
    for family, unversioned, versions, names in VERSIONED:
        for name in names:
            yield from applied(unversioned, name)
            for version in versions:
                for form in with_version(name, version):
                    yield from applied(f"{family}-{version}", form)
                if name.startswith("GNU") and name.endswith("License"):
                    for v in {version, version.removesuffix(".0")}:
                        for before in ("either version", "version"):
                            yield f"{family}-{version}", f"{name} as published by the Free Software Foundation, {before} {v}"
        if family.endswith("GPL"):
            yield from ((f"{family}-{v}", f"gnu.org/licenses/{family}-{v}") for v in versions)
            yield from ((f"{family}-{v}", f"gnu.org/licenses/old-licenses/{family}-{v}") for v in versions)
    for kind in CC_KINDS:
        full = "-".join(CC_PARTS[p] for p in kind.split("-"))
        # Older versions write some parts with hyphens or in the plural.
        spelled = {full, full.replace("NonCommercial", "Non-Commercial"), full.replace("ShareAlike", "Share Alike"),
                   full.replace("NonCommercial", "Noncommercial").replace("ShareAlike", "Share Alike"), full.replace("NoDerivatives", "NoDerivs")}
        names = [f"CC {kind}", f"CC-{kind} license", f"Creative Commons {kind}", *(f"Creative Commons {s}" for s in sorted(spelled)),
                 *(f"Creative Commons {s} License" for s in sorted(spelled))]
        for name in names:
            yield from applied(f"LicenseRef-CC-{kind}", name)
            for version in CC_VERSIONS:
                for form in (f"{name} {version}", f"{name} version {version}", f"{name} v{version}"):
                    yield from applied(f"CC-{kind}-{version}", form)
        yield from ((f"CC-{kind}-{v}", f"creativecommons.org/licenses/{kind}/{v}") for v in CC_VERSIONS)
    for license, names in NAMED.items():
        for name in names:
            yield from applied(license, name)


def license_templates() -> list[tuple[str, str]]:
    """Pairs of identifier and text."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("cardlens.llm").joinpath("licenses").iterdir()]
    return [*TEMPLATES.items(), *HEADERS, *wordings(), *sorted(texts)]
