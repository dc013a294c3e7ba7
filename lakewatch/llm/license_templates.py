"""Names and texts of common licences, in the markup of licence templates.

Wording between ``<<beginOptional>>`` and ``<<endOptional>>`` may be missing, and a
``<<var;...;match="...">>`` region may hold other words than the original.
"""

from __future__ import annotations

# Names whose mere mention counts, with the label of each.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_WARRANTY = """THIS SOFTWARE IS PROVIDED <<var;name="by";original="BY THE COPYRIGHT HOLDERS AND
CONTRIBUTORS";match=".{0,12}">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL <<var;name="holder";original="THE COPYRIGHT HOLDER OR
CONTRIBUTORS";match=".{1,12}">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_GPL_GRANT = """This program is free software<<beginOptional>>:<<endOptional>> you can redistribute
it and/or modify it under the terms of the GNU General Public License as published by the Free
Software Foundation"""

# Notices and whole texts, as (label, template).
TEMPLATES = [
    ("apache-2.0", """Licensed under <<beginOptional>>the terms of<<endOptional>>
<<beginOptional>>the<<endOptional>> Apache License, <<var;name="version";original="Version
2.0";match="version 2.0|version 2|v2.0|v2|2.0">>"""),
    ("apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not
use this <<var;name="work";original="file";match=".{1,3}">> except in compliance with the License.
You may obtain a copy of the License at <<beginOptional>>http://www.<<endOptional>>
<<beginOptional>>https://www.<<endOptional>>apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""),
    ("bsd-2-clause", f"{_REDISTRIBUTION} {_WARRANTY}"),
    ("bsd-3-clause", f"""{_REDISTRIBUTION} <<beginOptional>>3.<<endOptional>> Neither the name of
<<var;name="organization";original="the copyright holder";match=".{{1,12}}">> nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission. {_WARRANTY}"""),
    ("cc-by-4.0", "CC BY 4.0"),
    ("cc-by-nc-4.0", "CC BY-NC 4.0"),
    ("cc-by-nc-nd-4.0", "CC BY-NC-ND 4.0"),
    ("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0"),
    ("cc-by-nd-4.0", "CC BY-ND 4.0"),
    ("cc-by-sa-4.0", "CC BY-SA 4.0"),
    ("gpl-2.0", """GNU General Public License <<beginOptional>>as published by the Free Software
Foundation<<endOptional>> <<var;name="version";original="version 2";match="version 2|v2|2.0">>"""),
    ("gpl-2.0", f"""{_GPL_GRANT}; either version 2 of the License, or (at your option) any later
version."""),
    ("gpl-3.0", """GNU General Public License <<beginOptional>>as published by the Free Software
Foundation<<endOptional>> <<var;name="version";original="version 3";match="version 3|v3|3.0">>"""),
    ("gpl-3.0", f"""{_GPL_GRANT}, either version 3 of the License, or (at your option) any later
version."""),
    ("isc", """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute
this software for any purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS"
AND <<var;name="holder";original="THE AUTHOR";match=".{1,12}">> DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;name="holder";original="THE AUTHORS OR COPYRIGHT HOLDERS";match=".{1,12}">> BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""),
]
