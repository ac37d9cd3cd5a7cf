"""Wordings by which texts and files state their license, by SPDX identifier.

Brackets mark the words that name a license and its version, or that only its text
has; a passage must hold them unchanged.
"""

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_BSD = """[Redistribution and use in source and binary forms], with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse or promote products derived from this software] without specific prior written permission."""
_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _gnu_header(name: str, version: str) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the
[GNU {name} General Public License] as published by the Free Software Foundation, either [version {version} of the
License], or (at your option) [any later version]. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU {name} General Public License for more details."""


def _under(*names: str) -> list[str]:
    return [f"licensed under the [{name}]" for name in names]


def _commons(kind: str, name: str) -> list[str]:
    return [f"licensed under [CC {kind} 4.0]", f"licensed under [CC-{kind}-4.0]",
            f"licensed under a [Creative Commons {name} 4.0 International License]"]


TEXTS = {
    "MIT": [
        """[Permission is hereby granted, free of charge, to any person obtaining a copy] of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. """ + _AS_IS,
        *_under("MIT License")],
    "BSD-2-Clause": [f"{_BSD} {_BSD_AS_IS}", *_under("2-Clause BSD License", "BSD 2-Clause License")],
    "BSD-3-Clause": [f"{_BSD} {_BSD_NAMES} {_BSD_AS_IS}", *_under("3-Clause BSD License", "BSD 3-Clause License")],
    "ISC": [
        """[Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee] is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
        *_under("ISC License")],
    "Apache-2.0": [
        """[Licensed under the Apache License, Version 2.0] (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
        "[Apache License Version 2.0, January 2004] http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION",
        *_under("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0")],
    "MPL-2.0": [
        """This Source Code Form is [subject to the terms of the Mozilla Public License, v. 2.0]. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        "subject to the terms of the [Mozilla Public License, version 2.0]",
        *_under("Mozilla Public License, version 2.0", "Mozilla Public License 2.0")],
    "GPL-2.0-or-later": [_gnu_header("", "2")],
    "GPL-3.0-or-later": [_gnu_header("", "3")],
    "LGPL-2.1-or-later": [_gnu_header("Lesser", "2.1")],
    "LGPL-3.0-or-later": [_gnu_header("Lesser", "3")],
    "AGPL-3.0-or-later": [_gnu_header("Affero", "3")],
    "GPL-2.0": _under("GNU General Public License, version 2", "GNU General Public License v2", "GPL v2"),
    "GPL-3.0": _under("GNU General Public License, version 3", "GNU General Public License v3", "GPL v3"),
    "LGPL-3.0": _under("GNU Lesser General Public License, version 3", "LGPL v3"),
    "AGPL-3.0": _under("GNU Affero General Public License, version 3", "AGPL v3"),
    "CC-BY-4.0": _commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC0-1.0": ["released into the public domain under [CC0 1.0]", *_under("CC0 1.0")],
    "Unlicense": [
        """This is free and unencumbered software [released into the public domain]. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means."""],
    "All rights reserved": ["[All rights reserved]"],
}
