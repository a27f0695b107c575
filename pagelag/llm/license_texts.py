"""Reference texts of common licenses and license notices, labeled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for ``license``. A match must contain all ``required`` words, which rule out similar texts."""

    license: str
    text: str
    required: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {family}
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_TEXT_TEMPLATES = (
    Template("MIT", _MIT),
    Template("MIT", "Released under the MIT License", "MIT License"),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    Template("Apache-2.0", _APACHE, "Apache"),
    Template(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    Template("MPL-2.0", _MOZILLA),
    Template("Unlicense", _UNLICENSE),
    Template("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        Template(
            name,
            notice.format(family=family, version=version),
            f"GNU {family} {version}",
        )
        for name, family, version in _GNU_LICENSES
        for notice in (
            _GNU,
            "licensed under the GNU {family} General Public License, version {version}",
        )
    ),
    *(
        Template(
            f"CC-{code}-{version}",
            f"Licensed under {name} {version}",
            f"{name.removeprefix('a ')} {version}",
        )
        for code, title in _CREATIVE_COMMONS
        for name in (f"CC {code}", f"a Creative Commons {title}")
        for version in ("3.0", "4.0")
    ),
)

# Source files often contain only an SPDX tag instead of a license notice.
_SPDX_TAGS = {
    template.license: f"SPDX-License-Identifier: {template.license}"
    for template in _TEXT_TEMPLATES
}

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(Template(name, tag, required=tag) for name, tag in _SPDX_TAGS.items()),
)
