"""License notice templates, keyed by SPDX identifier where one exists.

The templates cover common one-line notices, plus the opening or operative sentences of the license texts
and their recommended headers.
"""

from __future__ import annotations

# Full names of the elements in a Creative Commons license code.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain the"
    " above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in"
    " binary form must reproduce the above copyright notice, this list of conditions and the following"
    " disclaimer in the documentation and/or other materials provided with the distribution."
)


def _cc_notices(code: str, version: str) -> tuple[str, ...]:
    terms = "-".join(_CC_TERMS[part] for part in code.split("-"))
    return f"CC {code} {version}", f"Creative Commons {terms} {version}"


def _gnu_notices(variant: str, version: str) -> tuple[str, ...]:
    return (
        f"under the GNU {variant} Public License, version {version}",
        f"under the terms of the GNU {variant} Public License as published by the Free Software Foundation,"
        f" either version {version} of the License",
    )


TEMPLATES: dict[str, tuple[str, ...]] = {
    "All-Rights-Reserved": ("All rights reserved",),
    "Apache-2.0": (
        "under the Apache License, Version 2.0",
        "Apache License, Version 2.0, January 2004",
    ),
    "BSD-2-Clause": (f"{_BSD_CLAUSES} THIS SOFTWARE IS PROVIDED BY",),
    "BSD-3-Clause": (f"{_BSD_CLAUSES} 3. Neither the name of",),
    "CC0-1.0": ("CC0 1.0 Universal", "under CC0 1.0"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
        " fee is hereby granted, provided that the above copyright notice and this permission notice appear"
        " in all copies.",
    ),
    "MIT": (
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": (
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    **{
        name: _gnu_notices(variant, version) for name, variant, version in _GNU_LICENSES
    },
    **{
        f"CC-{code}-{v}": _cc_notices(code, v)
        for code in _CC_CODES
        for v in ("3.0", "4.0")
    },
}
