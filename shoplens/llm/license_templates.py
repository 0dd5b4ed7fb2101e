"""Wording of common licenses and license notices, with marks for what may differ.

``<<optional>> ... <<end>>`` encloses words that may be left out, and
``<<words 1-20>>`` stands for that many words of any kind, such as names. All
other words are mandatory. Only words count, not case, marks or line breaks.
A template starts with mandatory words.
"""

TEMPLATES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of <<words 1-4>> and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice <<optional>>(including the next paragraph)<<end>> shall be
        included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        <<words 1-20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """
        Permission to use, copy, modify, <<optional>>and/or<<end>> distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND <<words 1-20>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<words 1-20>> BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
        OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: <<optional>>1.<<end>> Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. <<optional>>2.<<end>> Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution. <<optional>><<optional>>3.<<end>> Neither the name of
        <<words 1-20>> nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission.<<end>> THIS SOFTWARE IS PROVIDED BY <<words 1-20>> "AS IS" AND
        ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.""",
    "Apache-2.0": """
        under the Apache License, Version 2.0 <<optional>>(the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at <<words 4-12>> Unless required by applicable law or agreed
        to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied.<<end>>""",
    "GPL": """
        under the <<optional>>terms of the<<end>> GNU General Public License <<optional>>as published by the Free Software
        Foundation<<end>> <<optional>>either<<end>> version <<words 1-2>> <<optional>>of the License<<end>>
        <<optional>>or (at your option) any later version<<end>>""",
    "MIT-notice": "under the MIT License",
    "CC-BY-4.0": "under <<optional>>a<<end>> CC BY 4.0 <<optional>>International<<end>> <<optional>>License<<end>>",
    "CC-BY-NC-4.0": "under <<optional>>a<<end>> CC BY-NC 4.0 <<optional>>International<<end>> <<optional>>License<<end>>",
    "CC-BY-SA-4.0": "under <<optional>>a<<end>> CC BY-SA 4.0 <<optional>>International<<end>> <<optional>>License<<end>>",
}
