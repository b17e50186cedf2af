"""Wordings by which works declare common licences, under the licence's SPDX name.

``license_texts`` holds full texts. Here are the shorter forms: titles, headers of
source files and one-line notices.
"""

from __future__ import annotations

from pathlib import Path

#: One-line notices.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license, redistribution and use permitted.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
}
APACHE_TERMS = (
    'the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at"
)
APACHE_REST = (
    " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
    'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
    "express or implied. See the License for the specific language governing permissions and limitations under the License."
)
ASF = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file "
    "distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to you under "
)
#: Titles and headers.
HEADERS = {
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed under " + APACHE_TERMS, "Licensed under " + APACHE_TERMS + APACHE_REST,
        ASF + APACHE_TERMS, ASF + APACHE_TERMS + APACHE_REST,
    ],
    "MIT": [
        "The MIT License (MIT)", "Licensed under the MIT License.",
        "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "Licensed under CC0 1.0."],
}
#: Creative Commons licences: short form and title.
CREATIVE_COMMONS = {
    "CC-BY-4.0": ("BY", "Attribution"), "CC-BY-SA-4.0": ("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": ("BY-NC", "Attribution-NonCommercial"), "CC-BY-ND-4.0": ("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
#: GNU licences: title, version and date.
GNU = {
    "GPL-2.0": ("General", "2", "June 1991"), "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"), "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}
#: What the Affero licence says beyond the General Public License of the same version.
AFFERO = (
    " GNU Affero General Public License, 19 November 2007. Remote Network Interaction. Notwithstanding any other provision of "
    "this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely "
    "through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of "
    "your version by providing access to the Corresponding Source from a network server at no charge, through some standard or "
    "customary means of facilitating copying of software."
)


def gnu_forms(title: str, version: str, date: str) -> list[str]:
    """Title, notice and header of a GNU licence."""
    name = f"GNU {title} Public License"
    grant = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    rest = (
        " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have "
        f"received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
    )
    return [f"{name} Version {version}, {date}", f"This work is licensed under the {name}, version {version}.", grant, grant + rest]


def license_templates() -> dict[str, list[str]]:
    """All wordings of each licence."""
    found: dict[str, list[str]] = {name: [text] for name, text in NOTICES.items()}

    def add(name: str, texts: list[str]) -> None:
        found.setdefault(name, []).extend(texts)

    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        add(path.stem, [text])
        if path.stem == "GPL-3.0":
            add("AGPL-3.0", [text + AFFERO])
    for name, texts in HEADERS.items():
        add(name, texts)
    for name, (short, title) in CREATIVE_COMMONS.items():
        add(name, [f"Licensed under CC {short} 4.0.", f"Creative Commons {title} 4.0 International Public License",
                   f"This work is licensed under a Creative Commons {title} 4.0 International License."])
    for name, form in GNU.items():
        add(name, gnu_forms(*form))
    for name in found:
        ids = [name, f"{name}-only", f"{name}-or-later"] if name in GNU else [name]
        add(name, [f"SPDX-License-Identifier: {i}" for i in ids])
    return found
