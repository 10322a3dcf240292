"""Text templates for common public licenses and their license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text and its SPDX identifier. ``essentials`` are phrases that a match must contain."""

    license: str
    text: str
    essentials: tuple[str, ...] = ()


# Prefixes and license names used to build one-line notices.
_NOTICE_PREFIXES = ("Licensed under", "Released under", "Distributed under")
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LICENSE_NAMES = [
    ("MIT", "the", "MIT License"),
    ("ISC", "the", "ISC License"),
    ("BSD-2-Clause", "the", "BSD 2-Clause License"),
    ("BSD-3-Clause", "the", "BSD 3-Clause License"),
    ("Apache-2.0", "the", "Apache License, Version 2.0"),
    ("MPL-2.0", "the", "Mozilla Public License, Version 2.0"),
    ("GPL-2.0-only", "the", "GNU General Public License, version 2"),
    ("GPL-3.0-only", "the", "GNU General Public License, version 3"),
    ("LGPL-2.1-only", "the", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0-only", "the", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "the", "GNU Affero General Public License, version 3"),
    ("CC0-1.0", "", "CC0 1.0"),
    *((f"CC-{terms}-4.0", "", f"CC {terms} 4.0") for terms in _CREATIVE_COMMONS),
    *(
        (f"CC-{terms}-4.0", "a", f"Creative Commons {name} 4.0")
        for terms, name in _CREATIVE_COMMONS.items()
    ),
]

# License grants, conditions and standard file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
_GNU_LICENSES = [
    ("GPL-2.0-or-later", "GNU General Public License", "2"),
    ("GPL-3.0-or-later", "GNU General Public License", "3"),
    ("LGPL-2.1-or-later", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0-or-later", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0-or-later", "GNU Affero General Public License", "3"),
]

TEMPLATES = (
    *(
        LicenseTemplate(spdx, f"{prefix} {article} {name}", ("under", name))
        for spdx, article, name in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(
            spdx,
            _GNU.format(name, version),
            (name, f"version {version} of the License"),
        )
        for spdx, name, version in _GNU_LICENSES
    ),
    LicenseTemplate("MIT", _MIT, ("without restriction",)),
    LicenseTemplate("ISC", _ISC, ("for any purpose",)),
    LicenseTemplate("BSD-2-Clause", _BSD_2),
    LicenseTemplate("BSD-3-Clause", _BSD_3, ("endorse or promote",)),
    LicenseTemplate("Apache-2.0", _APACHE, ("Apache License, Version 2.0",)),
    LicenseTemplate("MPL-2.0", _MOZILLA, ("Mozilla Public License, v. 2.0",)),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# Keywords that indicate possible license text; every template contains at least one.
KEYWORD_PATTERN = r"licen[cs]e|rights|permission|redistribut|released|distributed"
