"""Wordings by which licences are recognised: full texts, notices, titles and SPDX lines.

Each is (label, wording, phrase): the phrase is part of the wording and must stand word for word.
"""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS."""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: The origin of this software must not be misrepresented."""

BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
and transmit the Software, and to prepare derivative works of the Software."""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

TEXTS = [
    ("apache", APACHE, "Apache License"),
    ("agpl", GPL.replace("GNU General", "GNU Affero General"), "Affero General Public License"),
    ("boost", BOOST, "any person or organization obtaining a copy"),
    ("bsd", BSD, "source and binary forms"),
    ("gpl", GPL, "GNU General Public License"),
    ("isc", ISC, "with or without fee"),
    ("lgpl", GPL.replace("GNU General", "GNU Lesser General"), "Lesser General Public License"),
    ("mit", MIT, "free of charge to any person obtaining"),
    ("mpl", MPL, "Mozilla Public License"),
    ("unlicense", UNLICENSE, "unencumbered software"),
    ("zlib", ZLIB, "must not be misrepresented"),
]

#: Sentences by which a text names its licence, and the openings of full texts that are often quoted alone.
SENTENCES = [
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("bsd", "released under the bsd license", "bsd license"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related rights", "waived all copyright"),
    ("gpl", "this work is licensed under the gnu general public license version", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
]

#: Titles of licence files, with the words that follow them there.
TITLES = [
    ("agpl", "gnu affero general public license version 3 19 november 2007", "affero general public license version 3"),
    ("apache", "apache license version 2 0 january 2004", "apache license version 2 0"),
    ("boost", "boost software license version 1 0", "boost software license"),
    ("bsd", "bsd 2 clause license copyright", "bsd 2 clause license"),
    ("bsd", "bsd 3 clause license copyright", "bsd 3 clause license"),
    ("gpl", "gnu general public license version 2 june 1991", "general public license version 2"),
    ("gpl", "gnu general public license version 3 29 june 2007", "general public license version 3"),
    ("isc", "isc license copyright", "isc license copyright"),
    ("lgpl", "gnu lesser general public license version 3 29 june 2007", "lesser general public license version 3"),
    ("mit", "mit license copyright", "mit license copyright"),
    ("mpl", "mozilla public license version 2 0", "mozilla public license version 2 0"),
]

#: Labels of SPDX identifiers; what follows these words, such as "only" or "or later", does not matter.
SPDX = {
    "agpl 3 0": "agpl", "apache 2 0": "apache", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "bsl 1 0": "boost",
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc0 1 0": "cc0", "gpl 2 0": "gpl", "gpl 3 0": "gpl", "isc": "isc",
    "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl", "mit": "mit", "mpl 2 0": "mpl", "unlicense": "unlicense", "zlib": "zlib",
}

TEMPLATES = [*TEXTS, *SENTENCES, *TITLES, *((label, f"spdx license identifier {name}", f"license identifier {name}") for name, label in SPDX.items())]
