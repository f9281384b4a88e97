"""Names and standard notices of common licenses. Matching ignores case and punctuation."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies the license ``label``. A ``verbatim`` template must match word for word."""

    label: str
    text: str
    verbatim: bool = False


LICENSE_NAMES = {
    "agpl": ["affero general public license"],
    "all-rights-reserved": ["all rights reserved"],
    "apache": ["apache license", "SPDX-License-Identifier: Apache"],
    "bsd": ["bsd license", "SPDX-License-Identifier: BSD"],
    "cc-by": [
        "CC BY 2.0",
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0",
    ],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gpl": ["general public license", "SPDX-License-Identifier: GPL"],
    "isc": ["isc license", "SPDX-License-Identifier: ISC"],
    "lgpl": ["lesser general public license", "SPDX-License-Identifier: LGPL"],
    "mit": ["mit license", "SPDX-License-Identifier: MIT"],
    "mpl": ["mozilla public license", "SPDX-License-Identifier: MPL"],
}

_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
your option) any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}
General Public License for more details."""

LICENSE_NOTICES = {
    "agpl": _GNU_NOTICE.format(work="program", kind="Affero"),
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
        other materials provided with the distribution.""",
    "gpl": _GNU_NOTICE.format(work="program", kind=""),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "lgpl": _GNU_NOTICE.format(work="library", kind="Lesser"),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}

TEMPLATES = (
    *(
        LicenseTemplate(label, name, verbatim=True)
        for label, names in LICENSE_NAMES.items()
        for name in names
    ),
    *(LicenseTemplate(label, notice) for label, notice in LICENSE_NOTICES.items()),
)
