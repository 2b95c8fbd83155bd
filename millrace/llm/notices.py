"""Wording of public licence notices by label, and the words that tell versions and variants of a licence apart."""

from __future__ import annotations

import re

# The licence's name, and its versions with the label of each.
_GNU = [
    ("gpl", "GNU General Public License", ["1", "2", "3"]),
    ("lgpl", "GNU Lesser General Public License", ["2", "2.1", "3"]),
    ("lgpl", "GNU Library General Public License", ["2"]),
    ("agpl", "GNU Affero General Public License", ["3"]),
]
# What each part of a Creative Commons code stands for, and how it is written.
_CC_PARTS = {"nc": ("NonCommercial", "non ?commercial"), "sa": ("ShareAlike", "share ?alike"), "nd": ("NoDerivatives", r"no ?deriv\w*(?: works)?")}
_CC_CODES = ["by", "by-nc", "by-sa", "by-nd", "by-nc-sa", "by-nc-nd"]

# Every paragraph of a notice is an entry of its own, so a notice is found by any of them.
NOTICES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
        " disclaimer in the documentation and/or other materials provided with the distribution",
    ],
    "apache": ["Licensed under the Apache License; you may not use this file except in compliance with the License"],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on"
        " an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
        "Apache License Version 2.0, January 2004 TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "mpl-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1; you may not use this file except in compliance with the License"],
    "mpl-2": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0 Definitions Contributor means each individual or legal entity that creates,"
        " contributes to the creation of, or owns Covered Software",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of"
        " Affirmer's Copyright and Related Rights and associated claims and causes of action",
    ],
}
# The last condition of a BSD licence tells its variants apart.
_BINARY = NOTICES["bsd"][2]
NOTICES |= {
    "bsd-2": [f"{_BINARY}. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"],
    "bsd-3": [f"{_BINARY}. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"],
    "bsd-4": [f"{_BINARY}. All advertising materials mentioning features or use of this software must display the following acknowledgement"],
}
# By label: words of which one sequence must stand in a passage, as a pattern over lower-case words with a space between.
TELLING = {
    "bsd-2": "provided with the distribution this software is provided",
    "bsd-3": r"provided with the distribution (?:\w{1,3} )?(?:neither the name|the names? of)",
    "bsd-4": r"provided with the distribution (?:\w{1,3} )?all advertising materials",
    "apache": "apache license",
    "apache-2": "apache license(?: version| v)? ?v?2|unless required by applicable law or agreed to in writing software distributed under the license",
    "mpl-1.1": "mozilla public license(?: version| v)? ?v?1 1",
    "mpl-2": "mozilla public license(?: version| v)? ?v?2",
}


def _add(label: str, texts: list[str], telling: str) -> None:
    NOTICES.setdefault(label, []).extend(texts)
    TELLING[label] = f"{TELLING[label]}|{telling}" if label in TELLING else telling


for _label, _name, _versions in _GNU:
    _program = f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name} as published by the Free Software Foundation"
    _add(_label, [_program, f"This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the {_name} for more details"], _name.lower())
    for _version in _versions:
        _number = _version.replace(".", " ") + ("(?! 1 )" if (_label, _version) == ("lgpl", "2") else "")
        _add(
            f"{_label}-{_version}",
            [
                f"This work is licensed under the {_name}, version {_version}",
                f"released under the terms of the {_name}, version {_version}",
                f"{_program}, either version {_version} of the License, or (at your option) any later version",
                f"{_name} Version {_version} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed",
            ],
            f"{_name.lower()}(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)? (?:version |v ?){_number}"
            f"|(?:licensed|released|distributed|available) under (?:the terms of )?version {_number} of the {_name.lower()}(?! into a single)",
        )
for _code in _CC_CODES:
    _parts = [_CC_PARTS[part] for part in _code.split("-")[1:]]
    _name = "-".join(["Attribution", *(written for written, _ in _parts)])
    _more = "|".join(pattern for _, pattern in _CC_PARTS.values())
    _short = _code.replace("-", " ") + "(?! (?:nc|sa|nd) )"
    _add(
        f"cc-{_code}",
        [
            f"This work is licensed under a Creative Commons {_name} International License",
            f"Licensed under CC {_code} 4.0",
            f"You accept and agree to be bound by the terms and conditions of this Creative Commons {_name} International Public License",
        ],
        f"creative commons {' '.join(['attribution', *(pattern for _, pattern in _parts)])}(?! (?:{_more}))|(?:creative commons|cc|creativecommons org licenses) {_short}",
    )

TELLING = {label: re.compile(f" (?:{words})(?= )".encode()) for label, words in TELLING.items()}
