"""Signatures of licences, as regular expressions over plain words.

Texts are compared in plain form: lower-case words with one space between them,
so "GPL-2.0+" reads "gpl 2 0" and an address such as "www.gnu.org/licenses/gpl.html"
"www gnu org licenses gpl html".  A pattern must match whole words.

Each line gives a label, a word without which the pattern can't match, and the
pattern.  The sections go from the strongest evidence to the weakest; within a
section, earlier lines come first.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """``priority`` is higher for stronger evidence; ``weight`` is how sure a match makes us, from 0 to 1."""

    label: str
    keyword: str
    pattern: str
    priority: int
    weight: float
    #: Reported even inside a stronger match.
    always: bool = False


# Sentences that stand in the licence itself.
TEXTS = r"""
apache-2.0 | apache | apache license version 2 0 january 2004
apache-2.0 | derivative | you may reproduce and distribute copies of the work or derivative works thereof in any medium
apache-2.0 | perpetual | grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-1.1 | apache | products derived from this software may not be called apache nor may apache appear in their name
apache-1.1 | apache | this product includes software developed by the apache software foundation
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | substantial | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0 | sublicense | to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided as is
isc | permission | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd | permission | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software is provided
bsd-2-clause | redistributions | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution this software is provided
bsd-3-clause | endorse | neither the names? of (?:\w+ ){1,12}(?:contributors )?may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause-clear | patent | no express or implied licenses to any party s patent rights are granted by this license
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
gpl-2.0 | gnu | gnu general public license version 2 june 1991
gpl-3.0 | gnu | gnu general public license version 3 29 june 2007
gpl-1.0 | gnu | gnu general public license version 1 february 1989
gpl-2.0 | freedom | the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
lgpl-2.0 | gnu | gnu library general public license version 2 june 1991
lgpl-2.1 | gnu | gnu lesser general public license version 2 1 february 1999
lgpl-3.0 | gnu | gnu lesser general public license version 3 29 june 2007
agpl-3.0 | affero | gnu affero general public license version 3 19 november 2007
agpl-3.0 | server | specifically designed to ensure cooperation with the community in the case of network server software
gfdl-1.1 | documentation | gnu free documentation license version 1 1 march 2000
gfdl-1.2 | documentation | gnu free documentation license version 1 2 november 2002
gfdl-1.3 | documentation | gnu free documentation license version 1 3 3 november 2008
mpl-1.0 | mozilla | mozilla public license version 1 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | incompatible | this source code form is incompatible with secondary licenses
epl-1.0 | eclipse | the accompanying program is provided under the terms of this eclipse public license
epl-2.0 | eclipse | eclipse public license v 2 0 the accompanying program
cddl-1.0 | distribution | common development and distribution license (?:cddl )?version 1 0
cddl-1.1 | distribution | common development and distribution license (?:cddl )?version 1 1
cpl-1.0 | common | the accompanying program is provided under the terms of this common public license
artistic-1.0 | intent | the intent of this document is to state the conditions under which a package may be copied
artistic-2.0 | verbatim | everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed preamble this license establishes the terms
unlicense | unencumbered | this is free and unencumbered software released into the public domain
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
bsl-1.0 | boost | boost software license version 1 0 august 17th 2003
bsl-1.0 | object | unless such copies or derivative works are solely in the form of machine executable object code generated by a source language processor
ofl-1.1 | sil | sil open font license version 1 1 26 february 2007
ofl-1.1 | font | the font software may be modified altered or added to
python-2.0 | python | this license agreement is between the python software foundation
postgresql | california | in no event shall the university of california be liable to any party for direct indirect special incidental or consequential damages
openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
php-3.01 | php | this product includes php software freely available from
curl | permission | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies the software
unicode | unicode | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
x11 | consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
ncsa | deal | to deal with the software without restriction including without limitation the rights to use copy modify
eupl-1.2 | european | european union public licence v 1 2
eupl-1.1 | european | european union public licence v 1 1
ms-pl | microsoft | microsoft public license ms pl this license governs use of the accompanying software
ms-rl | microsoft | microsoft reciprocal license ms rl this license governs use of the accompanying software
cc0-1.0 | affirmer | affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
cc-by | credit | you must give appropriate credit provide a link to the license and indicate if changes were made
cc-by-sa | remix | if you remix transform or build upon the material you must distribute your contributions under the same license
cc-by-nd | remix | if you remix transform or build upon the material you may not distribute the modified material
cc-by-nc | commercial | you may not use the material for commercial purposes
odbl-1.0 | database | open database license odbl
llama | llama | llama (?:2|3|3 1|3 2|3 3|4) is licensed under the llama (?:\d+ ){1,2}community license
openrail | restrictions | use based restrictions set forth in attachment a
elastic-2.0 | managed | you may not provide the software to third parties as a hosted or managed service
sspl-1.0 | server | server side public license version 1 october 16 2018
bsl-1.1 | production | grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
"""

# Tags and notices that put a file or a text under a licence.
NOTICES = r"""
apache-2.0 | spdx | spdx license identifier apache 2 0
apache-1.1 | spdx | spdx license identifier apache 1 1
mit-0 | spdx | spdx license identifier mit 0
mit | spdx | spdx license identifier mit
isc | spdx | spdx license identifier isc
0bsd | spdx | spdx license identifier 0bsd
bsd-2-clause | spdx | spdx license identifier bsd 2 clause
bsd-3-clause | spdx | spdx license identifier bsd 3 clause
bsd-4-clause | spdx | spdx license identifier bsd 4 clause
gpl-1.0 | spdx | spdx license identifier gpl 1 0(?: only| or later)?
gpl-2.0 | spdx | spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0 | spdx | spdx license identifier gpl 3 0(?: only| or later)?
lgpl-2.0 | spdx | spdx license identifier lgpl 2 0(?: only| or later)?
lgpl-2.1 | spdx | spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0 | spdx | spdx license identifier lgpl 3 0(?: only| or later)?
agpl-3.0 | spdx | spdx license identifier agpl 3 0(?: only| or later)?
mpl-1.1 | spdx | spdx license identifier mpl 1 1
mpl-2.0 | spdx | spdx license identifier mpl 2 0
epl-1.0 | spdx | spdx license identifier epl 1 0
epl-2.0 | spdx | spdx license identifier epl 2 0
cddl-1.0 | spdx | spdx license identifier cddl 1 0
unlicense | spdx | spdx license identifier unlicense
wtfpl | spdx | spdx license identifier wtfpl
zlib | spdx | spdx license identifier zlib
bsl-1.0 | spdx | spdx license identifier bsl 1 0
bsl-1.1 | spdx | spdx license identifier busl 1 1
ofl-1.1 | spdx | spdx license identifier ofl 1 1
cc0-1.0 | spdx | spdx license identifier cc0 1 0
cc-by-4.0 | spdx | spdx license identifier cc by 4 0
cc-by-3.0 | spdx | spdx license identifier cc by 3 0
cc-by-sa-4.0 | spdx | spdx license identifier cc by sa 4 0
cc-by-sa-3.0 | spdx | spdx license identifier cc by sa 3 0
cc-by-nc-4.0 | spdx | spdx license identifier cc by nc 4 0
cc-by-nd-4.0 | spdx | spdx license identifier cc by nd 4 0
cc-by-nc-sa-4.0 | spdx | spdx license identifier cc by nc sa 4 0
cc-by-nc-nd-4.0 | spdx | spdx license identifier cc by nc nd 4 0
apache-2.0 | apache | (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?apache (?:software )?license v(?:ersion)? ?2(?: 0)?
apache-2.0 | apache | (?:licensed|released|distributed|available) under (?:the )?apache (?:license )?2(?: 0)?(?: license)?
mit | mit | (?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?mit licen[cs]e
mit | mit | this (?:project|software|work|package|library|code) is mit licensed
bsd | bsd | (?:licensed|released|distributed|available) under (?:the |a )?(?:terms of the )?bsd (?:style )?licen[cs]e
bsd-2-clause | bsd | (?:licensed|released|distributed|available) under (?:the |a )?(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[cs]e)?
bsd-3-clause | bsd | (?:licensed|released|distributed|available) under (?:the |a )?(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: licen[cs]e)?
gpl-2.0 | gnu | licensed under the gnu general public licen[cs]e v(?:ersion)? ?2(?: 0)?(?: or later| or any later version)?
gpl-3.0 | gnu | licensed under the gnu general public licen[cs]e v(?:ersion)? ?3(?: 0)?(?: or later| or any later version)?
gpl-2.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation (?:either )?version 2
gpl-3.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation (?:either )?version 3
lgpl-2.1 | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-3.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 3
agpl-3.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu affero general public license
gfdl | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | mozilla | (?:licensed|released|distributed) under (?:the )?mozilla public licen[cs]e(?: v(?:ersion)?)? 2(?: 0)?
unlicense | unlicense | (?:licensed|released|distributed) under the unlicense
cc0-1.0 | cc0 | (?:licensed|released|distributed|dedicated) (?:under|to the public domain under|with) (?:the )?(?:creative commons )?cc0(?: 1 0)?
cc-by-nc-nd-4.0 | nd | licensed under (?:a |the )?(?:creative commons )?cc by nc nd 4 0
cc-by-nc-sa-4.0 | sa | licensed under (?:a |the )?(?:creative commons )?cc by nc sa 4 0
cc-by-nc-4.0 | nc | licensed under (?:a |the )?(?:creative commons )?cc by nc 4 0
cc-by-nd-4.0 | nd | licensed under (?:a |the )?(?:creative commons )?cc by nd 4 0
cc-by-sa-4.0 | sa | licensed under (?:a |the )?(?:creative commons )?cc by sa 4 0
cc-by-sa-3.0 | sa | licensed under (?:a |the )?(?:creative commons )?cc by sa 3 0
cc-by-4.0 | cc | licensed under (?:a |the )?(?:creative commons )?cc by 4 0
cc-by-3.0 | cc | licensed under (?:a |the )?(?:creative commons )?cc by 3 0
cc-by-4.0 | creative | licensed under a creative commons attribution 4 0 international licen[cs]e
cc-by-sa-4.0 | sharealike | licensed under a creative commons attribution sharealike 4 0 international licen[cs]e
cc-by-nc-4.0 | noncommercial | licensed under a creative commons attribution noncommercial 4 0 international licen[cs]e
cc-by-nd-4.0 | noderivatives | licensed under a creative commons attribution noderivatives 4 0 international licen[cs]e
cc-by-sa-3.0 | creative | text is available under the creative commons attribution share ?alike licen[cs]e
crown-ogl-3.0 | government | contains public sector information licensed under the open government licence v3 0
"""

# Addresses of licences.
ADDRESSES = r"""
apache-2.0 | apache | (?:www )?apache org licenses license 2 0(?: html| txt)?
apache-1.1 | apache | (?:www )?apache org licenses license 1 1
mit | opensource | (?:www )?opensource org licenses? mit(?: license php| html)?
isc | opensource | (?:www )?opensource org licenses? isc
bsd-2-clause | opensource | (?:www )?opensource org licenses? bsd 2 clause
bsd-3-clause | opensource | (?:www )?opensource org licenses? bsd 3 clause
bsd | opensource | (?:www )?opensource org licenses? bsd license(?: php)?
artistic-2.0 | opensource | (?:www )?opensource org licenses? artistic(?: license)? 2 0
zlib | opensource | (?:www )?opensource org licenses? zlib
gpl-2.0 | gnu | (?:www )?gnu org licenses (?:old licenses )?gpl 2 0(?: html| txt)?
gpl-3.0 | gnu | (?:www )?gnu org licenses gpl 3 0(?: html| txt)?
gpl | gnu | (?:www )?gnu org (?:licenses|copyleft) gpl(?: html| txt)?
lgpl-2.1 | gnu | (?:www )?gnu org licenses (?:old licenses )?lgpl 2 1(?: html| txt)?
lgpl-3.0 | gnu | (?:www )?gnu org licenses lgpl 3 0(?: html| txt)?
lgpl | gnu | (?:www )?gnu org (?:licenses|copyleft) lesser(?: html| txt)?
agpl-3.0 | gnu | (?:www )?gnu org licenses agpl 3 0(?: html| txt)?
gfdl | gnu | (?:www )?gnu org (?:licenses|copyleft) fdl(?: html| txt)?
mpl-1.1 | mozilla | (?:www )?mozilla org mpl 1 1
mpl-1.1 | mozilla | (?:www )?mozilla org mpl mpl 1 1(?: html)?
mpl-2.0 | mozilla | (?:www )?mozilla org (?:en us )?mpl 2 0
epl-1.0 | eclipse | (?:www )?eclipse org legal epl v10(?: html)?
epl-2.0 | eclipse | (?:www )?eclipse org legal epl (?:2 0|v20)(?: html)?
unlicense | unlicense | (?:www )?unlicense org
wtfpl | wtfpl | (?:www )?wtfpl net
bsl-1.0 | boost | (?:www )?boost org license 1 0(?: txt)?
ofl-1.1 | sil | scripts sil org ofl
postgresql | postgresql | (?:www )?postgresql org about licen[cs]e
php-3.01 | php | (?:www )?php net license 3 01(?: txt)?
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
public-domain | creativecommons | creativecommons org publicdomain mark 1 0
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
cc-by-2.0 | creativecommons | creativecommons org licenses by 2 0
cc-by-sa-4.0 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-sa-2.0 | creativecommons | creativecommons org licenses by sa 2 0
cc-by-nc-4.0 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nc-3.0 | creativecommons | creativecommons org licenses by nc 3 0
cc-by-nd-4.0 | creativecommons | creativecommons org licenses by nd 4 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 | creativecommons | creativecommons org licenses by nc sa 3 0
cc-by-nc-nd-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 | creativecommons | creativecommons org licenses by nc nd 3 0
odbl-1.0 | opendatacommons | opendatacommons org licenses odbl
pddl-1.0 | opendatacommons | opendatacommons org licenses pddl
odc-by-1.0 | opendatacommons | opendatacommons org licenses by
crown-ogl-3.0 | nationalarchives | nationalarchives gov uk doc open government licence version 3
"""

# Names of licences.
NAMES = r"""
apache-2.0 | apache | apache (?:software )?(?:public )?license(?: v(?:ersion)?)? 2(?: 0)?
apache-2.0 | apache | apache 2 0
apache-1.1 | apache | apache (?:software )?license(?: v(?:ersion)?)? 1 1
mit | expat | expat licen[cs]e
x11 | x11 | x11 licen[cs]e
isc | isc | isc licen[cs]e
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[cs]e
bsd-2-clause | bsd | (?:simplified bsd|free bsd|bsd 2 clause|2 clause bsd|two clause bsd) licen[cs]e
bsd-3-clause | bsd | (?:new bsd|revised bsd|modified bsd|bsd 3 clause|3 clause bsd|three clause bsd) licen[cs]e
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd) licen[cs]e
bsd | bsd | bsd (?:style |like )?licen[cs]e
gpl-2.0 | gnu | gnu general public licen[cs]e(?: v(?:ersion)?)? 2(?: 0)?
gpl-3.0 | gnu | gnu general public licen[cs]e(?: v(?:ersion)?)? 3(?: 0)?
gpl-2.0 | gpl | gpl (?:v|version )?2(?: 0)?
gpl-3.0 | gpl | gpl (?:v|version )?3(?: 0)?
gpl-2.0 | gplv2 | gplv2
gpl-3.0 | gplv3 | gplv3
lgpl-2.1 | gnu | gnu (?:lesser|library) general public licen[cs]e(?: v(?:ersion)?)? 2(?: 1)?
lgpl-3.0 | gnu | gnu lesser general public licen[cs]e(?: v(?:ersion)?)? 3(?: 0)?
lgpl | gnu | gnu (?:lesser|library) general public licen[cs]e
lgpl-2.1 | lgpl | lgpl (?:v|version )?2(?: 1)?
lgpl-3.0 | lgpl | lgpl (?:v|version )?3(?: 0)?
agpl-3.0 | affero | gnu affero general public licen[cs]e(?: v(?:ersion)?)?(?: 3(?: 0)?)?
agpl-3.0 | agpl | agpl (?:v|version )?3(?: 0)?
gfdl | gnu | gnu free documentation licen[cs]e
mpl-1.1 | mozilla | mozilla public licen[cs]e(?: v(?:ersion)?)? 1 1
mpl-2.0 | mozilla | mozilla public licen[cs]e(?: v(?:ersion)?)? 2(?: 0)?
mpl | mozilla | mozilla public licen[cs]e
epl-1.0 | eclipse | eclipse public licen[cs]e(?: v(?:ersion)?)? 1(?: 0)?
epl-2.0 | eclipse | eclipse public licen[cs]e(?: v(?:ersion)?)? 2(?: 0)?
epl | eclipse | eclipse public licen[cs]e
cddl | distribution | common development and distribution licen[cs]e
cpl-1.0 | common | common public licen[cs]e
ipl-1.0 | ibm | ibm public licen[cs]e
apsl-2.0 | apple | apple public source licen[cs]e
artistic | artistic | (?:perl )?artistic licen[cs]e
bsl-1.0 | boost | boost software licen[cs]e
zlib | zlib | zlib (?:libpng )?licen[cs]e
openssl | openssl | openssl licen[cs]e
python-2.0 | python | python (?:software foundation )?licen[cs]e
php-3.01 | php | php licen[cs]e
ruby | ruby | ruby licen[cs]e
vim | vim | vim licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
ofl-1.1 | sil | sil open font licen[cs]e
eupl | european | european union public licen[cs]e
cecill | cecill | cecill(?: free software)?(?: licen[cs]e)?(?: \d)*
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
unlicense | unlicense | the unlicense
wtfpl | wtfpl | wtfpl
beerware | beerware | beerware(?: licen[cs]e)?
json | evil | shall be used for good not evil
cc0-1.0 | cc0 | cc0(?: 1 0)?
cc-by-nc-nd | nd | cc by nc nd(?: \d 0)?
cc-by-nc-sa | sa | cc by nc sa(?: \d 0)?
cc-by-nc | nc | cc by nc(?: \d 0)?
cc-by-nd | nd | cc by nd(?: \d 0)?
cc-by-sa | sa | cc by sa(?: \d 0)?
cc-by | cc | cc by \d 0
cc-by-nc-nd | attribution | (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa | attribution | (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc | attribution | (?:creative commons )?attribution non ?commercial
cc-by-sa | attribution | (?:creative commons )?attribution share ?alike
cc-by | attribution | creative commons attribution
odbl-1.0 | database | open database licen[cs]e
odc-by-1.0 | commons | open data commons attribution licen[cs]e
crown-ogl | government | open government licen[cs]e
elastic-2.0 | elastic | elastic licen[cs]e
sspl-1.0 | server | server side public licen[cs]e
bsl-1.1 | business | business source licen[cs]e
commons-clause | clause | commons clause
polyform | polyform | polyform (?:noncommercial|small business|shield|strict|perimeter) licen[cs]e
llama | llama | llama (?:\d+ )*community licen[cs]e
openrail | openrail | (?:bigscience |creativeml )?openrail(?: m)?
gemma | gemma | gemma terms of use
"""

# Words that speak of a licence or of rights, without naming one.
HINTS = r"""
public-domain | domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
proprietary | proprietary | (?:proprietary and confidential|confidential and proprietary)
proprietary | prohibited | unauthori[sz]ed copying of this file via any medium is strictly prohibited
all-rights-reserved | reserved | all rights reserved
creative-commons | commons | creative commons
gpl | gpl | gpl
lgpl | lgpl | lgpl
agpl | agpl | agpl
non-commercial | only | (?:for )?non ?commercial (?:use|purposes) only
research-only | research | for research (?:use|purposes) only
licensed | licensed | licensed under
"""

#: Phrases that are always reported.
PHRASES = r"""
gpl | gnu | gnu general public license
apache | apache | apache license
cc-by | cc | cc by
mit | mit | mit license
"""


def _rules(lines: str, priority: int, weight: float, always: bool = False) -> list[Rule]:
    return [Rule(*(part.strip() for part in line.split("|", 2)), priority, weight, always)
            for line in lines.strip().splitlines()]


RULES = (_rules(TEXTS, 5, 1.0) + _rules(NOTICES, 4, 0.95) + _rules(ADDRESSES, 3, 0.9) + _rules(NAMES, 2, 0.8)
         + _rules(PHRASES, 2, 0.7, always=True) + _rules(HINTS, 1, 0.3))
