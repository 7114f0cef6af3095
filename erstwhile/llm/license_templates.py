"""Text templates for common licenses, keyed by SPDX identifier."""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Creative Commons conditions beyond attribution, as abbreviation -> full name.
_CC_CONDITIONS = {
    "": "",
    "-SA": "-ShareAlike",
    "-ND": "-NoDerivatives",
    "-NC": "-NonCommercial",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-NC-ND": "-NonCommercial-NoDerivatives",
}
_CC_EDITIONS = {"3.0": "Unported", "4.0": "International"}

# The name, version and date in the title of each GNU license.
_GNU_TITLES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3", "3 November 2008"),
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}

# Common names for each license.
LICENSE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    **{
        f"CC-BY{short}-{version}": (
            f"CC BY{short} {version}",
            f"Creative Commons Attribution{full} {version} {edition} License",
        )
        for short, full in _CC_CONDITIONS.items()
        for version, edition in _CC_EDITIONS.items()
    },
    **{
        license_id: (
            f"{name}, version {version}",
            f"GNU {license_id.split('-')[0]}v{version}",
        )
        for license_id, (name, version, _) in _GNU_TITLES.items()
    },
}

# Keywords that distinguish licenses even when they barely affect cosine similarity: license
# families and conditions, version numbers, and negations or restrictions.
QUALIFIERS = """
    affero agpl apache bsd cc0 commercial derivatives gfdl gpl isc lesser lgpl library mit mozilla
    mpl nc nd noderivatives noderivs noncommercial sa sharealike simplified
""".split()
VERSIONS = "1 2 3 4 5 6 7 8 9 agplv3 gfdlv1 gplv1 gplv2 gplv3 lgplv2 lgplv3".split()
NEGATIONS = (
    "cannot except formerly isn neither never no non nor not previously unless".split()
)

# Common one-line license grants.
NAME_TEMPLATES = (
    "{name}",
    "Licensed under the {name}",
    "Released under the {name}",
    "This work is licensed under the {name}",
    "Distributed under the terms of the {name}",
)

_GNU_NOTICE = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License,
    or (at your option) any later version.
"""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.
"""


def _format_gnu_notices(work_type: str) -> dict[str, str]:
    return {
        license_id: _GNU_NOTICE.format(work=work_type, name=name, version=version)
        for license_id, (name, version, _) in _GNU_TITLES.items()
        if "GPL" in license_id
    }


# The standard header of each license, or the grant clause from its text.
NOTICES = {
    **_format_gnu_notices("program"),
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License.
    """,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one
    """,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def get_standard_templates() -> list[tuple[str, str]]:
    """Return all built-in templates as (license id, template text) pairs."""
    grants = [
        (license_id, template.format(name=name))
        for license_id, names in LICENSE_NAMES.items()
        for name in names
        for template in NAME_TEMPLATES
    ]
    tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in LICENSE_NAMES
    ]
    titles = [
        (key, "{} Version {}, {}".format(*title)) for key, title in _GNU_TITLES.items()
    ]
    return [
        *grants,
        *tags,
        *titles,
        *NOTICES.items(),
        *_format_gnu_notices("library").items(),
    ]
