"""Templates for the published texts and notices of common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A reference `text` that identifies a `license`.

    `marks` lists any keywords that name the license or its version. A match must contain them all.
    """

    license: str
    text: str
    marks: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""
_GNU_NOTICE = "licensed under the GNU {kind} General Public License, version {version}"
_GNU = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "released under the MIT License", "MIT license"),
    LicenseTemplate("MIT", "licensed under the MIT License", "MIT license"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD_2),
    LicenseTemplate("BSD-3-Clause", _BSD_3),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate(
        "Apache-2.0", "licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate("MPL-2.0", _MPL, "Mozilla"),
    # Only "unencumbered" distinguishes the Unlicense from other public domain dedications.
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    *(
        LicenseTemplate(
            name, template.format(kind=kind, version=version), f"GNU {kind} {version}"
        )
        for name, (kind, version) in _GNU.items()
        for template in (_GNU_HEADER, _GNU_NOTICE)
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-{version}",
            f"licensed under {name} {version}",
            f"{name} {version}",
        )
        for code, full_name in _CREATIVE_COMMONS.items()
        for name in (f"CC {code}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
)

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        LicenseTemplate(name, f"SPDX-License-Identifier: {name}", f"SPDX {name}")
        for name in dict.fromkeys(template.license for template in _TEXT_TEMPLATES)
    ),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved", "reserved"),
)
