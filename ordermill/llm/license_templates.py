"""Default notice templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """One wording of a license. Words in braces distinguish it from similar licenses and are required to match."""

    license: str
    text: str


# SPDX identifiers mapped to the license names used in one-line notices.
LICENSE_NAMES = {
    "MIT": ["the {MIT} License"],
    "ISC": ["the {ISC} License"],
    "Apache-2.0": [
        "the {Apache} License, Version {2}.0",
        "the {Apache} License {2}.0",
        "the {Apache 2}.0 License",
    ],
    "BSD-2-Clause": ["the {BSD 2}-Clause License", "the {2}-Clause {BSD} License"],
    "BSD-3-Clause": ["the {BSD 3}-Clause License", "the {3}-Clause {BSD} License"],
    "MPL-2.0": ["the {Mozilla} Public License, version {2}.0"],
    "GPL-2.0": ["the {GNU} General Public License, version {2}", "the GNU {GPL v2}"],
    "GPL-3.0": ["the {GNU} General Public License, version {3}", "the GNU {GPL v3}"],
    "LGPL-2.1": ["the GNU {Lesser} General Public License, version {2.1}"],
    "LGPL-3.0": ["the GNU {Lesser} General Public License, version {3}"],
    "AGPL-3.0": ["the GNU {Affero} General Public License, version {3}"],
    "CC0-1.0": ["{CC0} 1.0"],
}

# Creative Commons license codes and full names, expanded below for the widely used versions.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_NAMES = {
    f"CC-{code}-{version}": [
        f"{{CC {code} {version}}}",
        f"a Creative Commons {{{name} {version}}} License",
    ]
    for code, name in CREATIVE_COMMONS.items()
    for version in ("3.0", "4.0")
}

# Grant clauses taken from the published license texts and file headers.
GRANTS = [
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "Apache-2.0",
        'Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0.",
    ),
    Template(
        "Unlicense",
        "This is free and {unencumbered} software released into the public domain.",
    ),
    Template("LicenseRef-All-Rights-Reserved", "{All rights reserved}."),
]
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to {endorse} or promote "
    "products derived from this software without specific prior written permission."
)
GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} "
    "Public License as published by the Free Software Foundation, either version {{{version}}} of the License"
)
GNU_LICENSES = {
    "GPL-2.0": ("GNU General", "2"),
    "GPL-3.0": ("GNU General", "3"),
    "LGPL-2.1": ("GNU Lesser General", "2.1"),
    "LGPL-3.0": ("GNU Lesser General", "3"),
    "AGPL-3.0": ("GNU Affero General", "3"),
}

COMMON_TEMPLATES = (
    *(
        Template(spdx_id, f"{verb} under {name}")
        for spdx_id, names in (LICENSE_NAMES | CREATIVE_COMMONS_NAMES).items()
        for name in names
        for verb in ("Licensed", "Released")
    ),
    *GRANTS,
    Template("BSD-2-Clause", BSD_GRANT),
    Template("BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE}"),
    *(
        Template(key, GNU_GRANT.format(name=name, version=version))
        for key, (name, version) in GNU_LICENSES.items()
    ),
)
