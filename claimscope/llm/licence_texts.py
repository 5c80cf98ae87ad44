"""Licence notices as authors put them into documents and source files, by SPDX identifier."""

from __future__ import annotations

from itertools import product

GNU = (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.0", "2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)
CREATIVE_COMMONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
# Each element of a Creative Commons licence with its spellings.
ELEMENTS = {
    "NC": ("NonCommercial", "Non-Commercial"),
    "SA": ("ShareAlike", "Share Alike"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivative Works"),
}
NAMED = {
    "Apache-1.1": ("Apache License, Version 1.1", "Apache Software License, Version 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"),
    "ECL-2.0": ("Educational Community License, Version 2.0",),
    "CDDL-1.0": ("Common Development and Distribution License, Version 1.0",),
    "CDDL-1.1": ("Common Development and Distribution License, Version 1.1",),
    "EUPL-1.1": ("European Union Public Licence, Version 1.1", "EUPL, Version 1.1"),
    "EUPL-1.2": ("European Union Public Licence, Version 1.2", "EUPL, Version 1.2"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "Artistic-2.0": ("Artistic License 2.0",),
    "OFL-1.1": ("SIL Open Font License, Version 1.1",),
    "ODbL-1.0": ("Open Database License", "Open Data Commons Open Database License v1.0"),
    "ODC-By-1.0": ("Open Data Commons Attribution License v1.0", "Open Data Commons Attribution License"),
    "Zlib": ("zlib License",),
    "Unlicense": ("Unlicense",),
}
COMPLIANCE = (
    "Licensed under the {}, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
    "You may obtain a copy of the License at {} Unless required by applicable law or agreed to in "
    "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
    "either express or implied. See the License for the specific language governing permissions and limitations under the License."
)
REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product "
    "includes software developed by the copyright holder. "
)
ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission."
)
WHOLE = {
    "Apache-2.0": (COMPLIANCE.format("Apache License", "http://www.apache.org/licenses/LICENSE-2.0"),),
    "ECL-2.0": (COMPLIANCE.format("Educational Community License", "http://www.osedu.org/licenses/ECL-2.0"),),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",),
    "BSD-2-Clause": (REDISTRIBUTION,),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        REDISTRIBUTION + ENDORSEMENT,
    ),
    "BSD-4-Clause": (REDISTRIBUTION + ADVERTISING + ENDORSEMENT,),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies "
        "this distribution.",
    ),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "This work is licensed under a Creative Commons Zero v1.0 Universal License.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions:",
    ),
}


def gnu(short: str, name: str, version: str) -> dict[str, tuple[str, ...]]:
    """Notices of one version alone, and of that version or later ones."""
    v = version.removesuffix(".0")
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    by = "as published by the Free Software Foundation"
    named = (
        f"This work is licensed under the {name}, version {v}", f"This work is licensed under the {name} v{v}",
        f"This work is licensed under the {name} {v}", f"Licensed under the {short}v{v}", f"Licensed under the {short} version {v}",
        f"Licensed under the {short} {v}", f"{free} {name} version {v} {by}",
    )
    option = "or (at your option) any later version"
    later = (*(f"{n} {more}" for n in named for more in ("or later", option)), f"Licensed under the {short}v{v}+")
    of = f"version {v} of the"
    return {
        f"{short}-{version}-only": (*named, f"This work is licensed under {of} {name}", f"{free} {name} {by}, {of} License"),
        f"{short}-{version}-or-later": (
            *later, f"{free} {name} {by}, either {of} License, {option}.", f"SPDX-License-Identifier: {short}-{version}+",
        ),
    }


def creative_commons(elements: tuple[str, ...], version: str) -> dict[str, tuple[str, ...]]:
    """Notices of the licence with these elements besides attribution."""
    code = "-".join(("BY", *elements))
    names = ["-".join(("Attribution", *spelt)) for spelt in product(*(ELEMENTS[e] for e in elements))]
    whole = (f"This work is licensed under a Creative Commons {n} {version} {CREATIVE_COMMONS[version]} License." for n in names)
    return {f"CC-{code}-{version}": (f"Licensed under CC {code} {version}.", *whole)}


def templates() -> dict[str, tuple[str, ...]]:
    """All notices, with the SPDX tag of each licence."""
    parts = [gnu(short, name, v) for short, name, versions in GNU for v in versions]
    parts += [
        creative_commons(e, v) for v in CREATIVE_COMMONS for e in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
    ]
    parts += [{licence: tuple(f"Licensed under the {n}." for n in names)} for licence, names in NAMED.items()]
    found: dict[str, tuple[str, ...]] = {}
    for licence, texts in (item for part in (*parts, WHOLE) for item in part.items()):
        found[licence] = (*found.get(licence, (f"SPDX-License-Identifier: {licence}",)), *texts)
    return found
