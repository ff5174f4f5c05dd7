"""Default templates for license detection.

Square brackets mark required words. They distinguish similar licenses, so a match must contain all of them.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license_id: str
    text: str


# SPDX identifiers mapped to the names used in license notices.
_LICENSE_NAMES = {
    "Apache-2.0": ["the [Apache] License, Version [2].0", "the [Apache 2].0 License"],
    "MIT": ["the [MIT License]"],
    "ISC": ["the [ISC License]"],
    "BSD-2-Clause": ["the [BSD 2]-Clause License", "the [2]-Clause [BSD] License"],
    "BSD-3-Clause": ["the [BSD 3]-Clause License", "the [3]-Clause [BSD] License"],
    "MPL-2.0": ["the [Mozilla] Public License, version [2].0"],
    "EPL-2.0": ["the [Eclipse] Public License, version [2].0"],
    "CC0-1.0": ["[CC0] 1.0 Universal"],
}
# GNU licenses as (qualifier before "General Public License", version).
_GNU_VARIANTS = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}
_LICENSE_NAMES |= {
    key: ["the [GNU {}] General Public License, version [{}]".format(*variant)]
    for key, variant in _GNU_VARIANTS.items()
}
# Creative Commons license conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_LICENSE_NAMES |= {
    f"CC-{code}-{version}.0": [
        f"[CC {code} {version}].0",
        f"a [Creative Commons {'-'.join(map(_CC_CONDITIONS.get, code.split('-')))} {version}].0 License",
    ]
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in (3, 4)
}

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the [GNU {}] General Public License
    as published by the Free Software Foundation, either version [{}] of the License, or (at your option) any later
    version."""
_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
# Grant clauses for short licenses and standard notices for long ones.
_LICENSE_TEXTS = (
    {
        "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
        "ISC": """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "BSD-2-Clause": _BSD_TERMS,
        "BSD-3-Clause": f"""{_BSD_TERMS}
    Neither the name of the copyright holder nor the names of its contributors may be used to [endorse] or promote
    products derived from this software without specific prior written permission.""",
        "Apache-2.0": """
    Licensed under the [Apache] License, Version [2].0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at""",
        "MPL-2.0": """
    This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2].0. If a copy of the MPL was
    not distributed with this file, You can obtain one at""",
        "Unlicense": "This is free and [unencumbered] software released into the public domain.",
        "LicenseRef-All-Rights-Reserved": "[All rights reserved]",
    }
    | {key: _GNU_NOTICE.format(*variant) for key, variant in _GNU_VARIANTS.items()}
)

COMMON_LICENSES = (
    *(LicenseTemplate(key, text) for key, text in _LICENSE_TEXTS.items()),
    *(
        LicenseTemplate(key, f"SPDX-License-Identifier: [{key}]")
        for key in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(key, f"{verb} under {name}")
        for key, names in _LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released")
    ),
)
