"""Default license templates for the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text of at least three words. A match must align all of the `required` words."""

    license: str
    form: str
    text: str
    required: str = ""


# SPDX identifier -> (name used in notices, required words that distinguish similar licenses).
_LICENSE_NAMES = {
    "MIT": ("the MIT License", "MIT"),
    "ISC": ("the ISC License", "ISC"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache 2"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "BSD 2"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "BSD 3"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "Mozilla 2"),
    "GPL-2.0": ("the GNU General Public License, version 2", "GNU 2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GNU 3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "Lesser 2"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "Lesser 3"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "Affero"),
    "CC0-1.0": ("CC0 1.0", "CC0"),
    **{
        f"CC-{terms}-4.0": (f"CC {terms} 4.0", f"CC {terms} 4")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
}
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

# Standard grant text and file headers of common licenses.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

TEMPLATES = (
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved."),
    *(
        LicenseTemplate(spdx_id, "notice", f"{prefix} {name}.", required)
        for spdx_id, (name, required) in _LICENSE_NAMES.items()
        for prefix in _NOTICE_PREFIXES
    ),
    LicenseTemplate("MIT", "grant", _MIT),
    LicenseTemplate("ISC", "grant", _ISC),
    LicenseTemplate("Apache-2.0", "grant", _APACHE, "Apache"),
    LicenseTemplate("BSD-2-Clause", "grant", _BSD),
    LicenseTemplate("BSD-3-Clause", "grant", _BSD + _BSD_THIRD_CLAUSE, "endorse"),
    LicenseTemplate("MPL-2.0", "grant", _MPL, "Mozilla"),
    LicenseTemplate("GPL-2.0", "grant", _GNU.format("", "2"), "2"),
    LicenseTemplate("GPL-3.0", "grant", _GNU.format("", "3"), "3"),
    LicenseTemplate("LGPL-2.1", "grant", _GNU.format("Lesser", "2.1"), "Lesser 2"),
    LicenseTemplate("LGPL-3.0", "grant", _GNU.format("Lesser", "3"), "Lesser 3"),
    LicenseTemplate("AGPL-3.0", "grant", _GNU.format("Affero", "3"), "Affero"),
    LicenseTemplate("Unlicense", "grant", _UNLICENSE),
)
