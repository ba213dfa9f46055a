"""Public licence notices that texts are compared with, by SPDX name.

A name that ends in ``-text`` is the licence's own notice for source files or
works; the other names are the one-line forms. Licences whose notices differ in
a word or two are all listed, so that the closest one is found. Words in brackets
tell the licence and its version: a text that lacks one of them is under another
licence.
"""

_CC_KINDS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}

_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("[Lesser] General", "2.1"),
    "LGPL-3.0": ("[Lesser] General", "3"),
    "AGPL-3.0": ("[Affero] General", "3"),
}

_BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution."""

_ZERO_CLAUSE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted"""

NOTICES = {
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Released under the [MIT] License.",
    "ISC": "Released under the [ISC] License.",
    "BSD-2-Clause": "Released under the [BSD] [2-Clause] License.",
    "BSD-3-Clause": "Released under the [BSD] [3-Clause] License.",
    "Apache-2.0": "Licensed under the [Apache] License, Version [2.0].",
    "MPL-2.0": "Licensed under the [Mozilla] Public License, Version [2.0].",
    "EPL-2.0": "Licensed under the [Eclipse] Public License, Version [2.0].",
    "BSL-1.0": "Distributed under the [Boost] Software License, Version [1.0].",
    "OFL-1.1": "This Font Software is licensed under the [SIL] Open [Font] License, Version [1.1].",
    "CC0-1.0": "Licensed under [CC0] [1.0].",
    **{f"CC-{kind}-{version}": f"Licensed under [CC] [{kind}] [{version}]." for kind in _CC_KINDS for version in _CC_VERSIONS},
    **{
        f"CC-{kind}-{version}-text": f"This work is licensed under a Creative Commons [{name}] [{version}] {reach} License."
        for kind, name in _CC_KINDS.items()
        for version, reach in _CC_VERSIONS.items()
    },
    **{
        f"{name}-only": f"This work is licensed under the [GNU] {kind} [Public] License, version [{version}]."
        for name, (kind, version) in _GNU.items()
    },
    **{
        f"{name}-or-later-text": f"""This program is free software: you can redistribute it and/or modify it under the terms of
        the [GNU] {kind} [Public] License as published by the Free Software Foundation, either version [{version}] of the License, or
        (at your option) any later version."""
        for name, (kind, version) in _GNU.items()
    },
    "MIT-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "Apache-2.0-text": """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    "BSD-2-Clause-text": _BSD_2_CLAUSE,
    "BSD-3-Clause-text": f"""{_BSD_2_CLAUSE} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.""",
    "0BSD-text": f"{_ZERO_CLAUSE}.",
    "ISC-text": f"""{_ZERO_CLAUSE}, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "MPL-2.0-text": """This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "EPL-2.0-text": """This program and the accompanying materials are made available under the terms of the [Eclipse] Public
        License [2.0] which is available at https://www.eclipse.org/legal/epl-2.0""",
    "Zlib-text": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
        be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
        software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject
        to the following restrictions""",
    "Unlicense-text": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    "CC0-1.0-text": """To the extent possible under law, the author(s) have dedicated all copyright and related and
        neighboring rights to this software to the public domain worldwide. This software is distributed without any
        warranty.""",
}
