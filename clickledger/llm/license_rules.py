"""License signatures, strongest section first and in order of priority within a section.

A line holds a label, a keyword that must occur in a text before the rule is tried, and a
regular expression over lower-case words with one space between them ("CC BY-NC 4.0" reads
"cc by nc 4 0").
"""

#: Distinctive sentences of license texts.
TEXTS = """
mit                  granted     permission is hereby granted free of charge to any person obtaining a copy of this software
mit                  warrant     the software is provided as is without warranty of any kind
isc                  purpose     permission to use copy modify and or distribute this software for any purpose with or without fee
0bsd                 purpose     permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
bsd-4-clause         advertis    all advertising materials mentioning features or use of this software must display
bsd-3-clause         endorse     neither the name of (?:\\S+ ){1,12}may be used to endorse or promote products
bsd-2-clause         redistribut redistribution and use in source and binary forms with or without modification are permitted
apache-2.0           apache      you may not use this file except in compliance with the license
apache-1.1           redistribut products derived from this software may not be called apache
gpl-3.0              surrender   the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2.0              freedom     the licenses for most software are designed to take away your freedom to share and change it
gpl-any              redistribut you can redistribute it and or modify it under the terms of the gnu general public license
lgpl-any             redistribut you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl-any             redistribut you can redistribute it and or modify it under the terms of the gnu affero general public license
mpl-2.0              mozilla     this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1              mozilla     the contents of this file are subject to the mozilla public license version 1 1
epl-1.0              eclipse     the accompanying program is provided under the terms of this eclipse public license
cddl-1.0             development the contents of this file are subject to the terms of the common development and distribution license
unlicense            unencumber  this is free and unencumbered software released into the public domain
wtfpl                fuck        do what the fuck you want to
zlib                 altered     altered source versions must be plainly marked as such
bsl-1.0              boost       permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
artistic-2.0         artistic    this license establishes the terms under which a given free software package may be copied modified distributed
ofl-1.1              font        this font software is licensed under the sil open font license
postgresql           postgresql  permission to use copy modify and distribute this software and its documentation for any purpose without fee
openssl              openssl     this product includes software developed by the openssl project
json                 evil        the software shall be used for good not evil
python-2.0           python      psf is making python available to licensee on an as is basis
ncsa                 illinois    university of illinois ncsa open source license
cc0-1.0              waive       affirmer hereby overtly fully permanently irrevocably and unconditionally waives
beerware             beer        you can buy me a beer in return
"""

#: Full names, with a version where the label has one.
NAMES = """
apache-2.0           apache      apache (?:software )?licen[cs]e(?: version| v)? 2(?: 0)?
apache-1.1           apache      apache (?:software )?licen[cs]e(?: version| v)? 1 1
apache-1.0           apache      apache (?:software )?licen[cs]e(?: version| v)? 1 0
agpl-3.0             affero      (?:gnu )?affero general public licen[cs]e(?: version| v)? 3(?: 0)?
agpl-1.0             affero      affero general public licen[cs]e(?: version| v)? 1(?: 0)?
lgpl-3.0             lesser      (?:gnu )?lesser general public licen[cs]e(?: version| v)? 3(?: 0)?
lgpl-2.1             lesser      (?:gnu )?lesser general public licen[cs]e(?: version| v)? 2 1
lgpl-2.0             library     (?:gnu )?library general public licen[cs]e(?: version| v)? 2(?: 0)?
gpl-3.0              general     (?:gnu )?general public licen[cs]e(?: version| v)? 3(?: 0)?
gpl-2.0              general     (?:gnu )?general public licen[cs]e(?: version| v)? 2(?: 0)?
gpl-1.0              general     (?:gnu )?general public licen[cs]e(?: version| v)? 1(?: 0)?
gfdl-1.3             documentat  (?:gnu )?free documentation licen[cs]e(?: version| v)? 1 3
gfdl-1.2             documentat  (?:gnu )?free documentation licen[cs]e(?: version| v)? 1 2
gfdl-1.1             documentat  (?:gnu )?free documentation licen[cs]e(?: version| v)? 1 1
mpl-2.0              mozilla     mozilla public licen[cs]e(?: version| v)? 2(?: 0)?
mpl-1.1              mozilla     mozilla public licen[cs]e(?: version| v)? 1 1
mpl-1.0              mozilla     mozilla public licen[cs]e(?: version| v)? 1 0
epl-2.0              eclipse     eclipse public licen[cs]e(?: version| v)? 2(?: 0)?
epl-1.0              eclipse     eclipse public licen[cs]e(?: version| v)? 1(?: 0)?
eupl-1.2             european    european union public licen[cs]e(?: version| v)? 1 2
eupl-1.1             european    european union public licen[cs]e(?: version| v)? 1 1
cddl-1.1             development common development and distribution licen[cs]e(?: version| v)? 1 1
cddl-1.0             development common development and distribution licen[cs]e(?: version| v)? 1 0
cpl-1.0              common      common public licen[cs]e(?: version| v)? 1(?: 0)?
ipl-1.0              ibm         ibm public licen[cs]e(?: version| v)? 1(?: 0)?
cecill-2.1           cecill      cecill(?: free software)? licen[cs]e(?: agreement)?(?: version| v)? 2 1
cecill-2.0           cecill      cecill(?: free software)? licen[cs]e(?: agreement)?(?: version| v)? 2 0
cecill-b             cecill      cecill b
cecill-c             cecill      cecill c
bsd-4-clause         bsd         (?:original|4 clause|four clause) bsd(?: licen[cs]e)?
bsd-4-clause         bsd         bsd 4 clause
bsd-3-clause         bsd         (?:new|modified|revised|3 clause|three clause) bsd(?: licen[cs]e)?
bsd-3-clause         bsd         bsd 3 clause
bsd-2-clause         bsd         (?:simplified|freebsd|2 clause|two clause) bsd(?: licen[cs]e)?
bsd-2-clause         bsd         bsd 2 clause
0bsd                 bsd         (?:0bsd|zero clause bsd|bsd zero clause)(?: licen[cs]e)?
mit-0                mit         mit no attribution(?: licen[cs]e)?
mit                  mit         (?:the )?mit licen[cs]e
mit                  expat       expat licen[cs]e
x11                  x11         x11 licen[cs]e
isc                  isc         isc licen[cs]e
zlib                 zlib        zlib(?: libpng)? licen[cs]e
libpng               libpng      libpng licen[cs]e
bsl-1.0              boost       boost software licen[cs]e(?: version| v)?(?: 1(?: 0)?)?
busl-1.1             business    business source licen[cs]e(?: version| v)?(?: 1 1)?
sspl-1.0             server      server side public licen[cs]e(?: version| v)?(?: 1)?
elastic-2.0          elastic     elastic licen[cs]e(?: version| v)? 2(?: 0)?
artistic-2.0         artistic    artistic licen[cs]e(?: version| v)? 2(?: 0)?
artistic-1.0         artistic    artistic licen[cs]e(?: version| v)? 1(?: 0)?
afl-3.0              academic    academic free licen[cs]e(?: version| v)? 3(?: 0)?
afl-2.1              academic    academic free licen[cs]e(?: version| v)? 2 1
osl-3.0              open        open software licen[cs]e(?: version| v)? 3(?: 0)?
osl-2.1              open        open software licen[cs]e(?: version| v)? 2 1
apsl-2.0             apple       apple public source licen[cs]e(?: version| v)? 2(?: 0)?
apsl-1.2             apple       apple public source licen[cs]e(?: version| v)? 1 2
npl-1.1              netscape    netscape public licen[cs]e(?: version| v)? 1 1
npl-1.0              netscape    netscape public licen[cs]e(?: version| v)? 1 0
ms-pl                microsoft   microsoft public licen[cs]e
ms-rl                microsoft   microsoft reciprocal licen[cs]e
odbl-1.0             database    open (?:data commons )?(?:open )?database licen[cs]e
odc-by-1.0           attribution open data commons attribution licen[cs]e
pddl-1.0             dedication  (?:open data commons )?public domain dedication and licen[cs]e
ofl-1.1              font        (?:sil )?open font licen[cs]e(?: version| v)?(?: 1 1)?
upl-1.0              universal   universal permissive licen[cs]e
ecl-2.0              educational educational community licen[cs]e(?: version| v)? 2(?: 0)?
python-2.0           python      python(?: software foundation)? licen[cs]e(?: version| v)?(?: 2(?: 0)?)?
php-3.01             php         php licen[cs]e(?: version| v)? 3 01
php-3.0              php         php licen[cs]e(?: version| v)? 3 0
ruby                 ruby        ruby licen[cs]e
postgresql           postgresql  postgresql licen[cs]e
openssl              openssl     openssl licen[cs]e
openldap             openldap    openldap public licen[cs]e
unicode              unicode     unicode licen[cs]e(?: agreement)?
w3c                  w3c         w3c (?:software(?: notice)?(?: and)? )?licen[cs]e
zpl-2.1              zope        zope public licen[cs]e(?: version| v)? 2 1
zpl-2.0              zope        zope public licen[cs]e(?: version| v)? 2 0
lppl-1.3c            latex       latex project public licen[cs]e(?: version| v)? 1 3c
lppl-any             latex       latex project public licen[cs]e
qpl-1.0              q           q public licen[cs]e(?: version| v)?(?: 1(?: 0)?)?
sleepycat            sleepycat   sleepycat licen[cs]e
vim                  vim         vim licen[cs]e
curl                 curl        curl licen[cs]e
icu                  icu         icu licen[cs]e
ijg                  jpeg        independent jpeg group licen[cs]e
ftl                  freetype    freetype (?:project )?licen[cs]e
imagemagick          imagemagick imagemagick licen[cs]e
watcom-1.0           watcom      sybase open watcom public licen[cs]e
sgi-b-2.0            sgi         sgi free software licen[cs]e b
simpl-2.0            simple      simple public licen[cs]e(?: version| v)? 2(?: 0)?
mulanpsl-2.0         mulan       mulan permissive software licen[cs]e(?: version| v)? 2
mulanpsl-1.0         mulan       mulan permissive software licen[cs]e(?: version| v)? 1
blueoak-1.0.0        blue        blue oak model licen[cs]e
hippocratic-2.1      hippocratic hippocratic licen[cs]e(?: version| v)?(?: 2 1)?
parity-7.0.0         parity      parity public licen[cs]e
polyform-nc-1.0.0    polyform    polyform noncommercial licen[cs]e
polyform-sb-1.0.0    polyform    polyform small business licen[cs]e
openrail             openrail    (?:creativeml |bigscience )?(?:open ?rail|rail)(?: m| s| d)?(?: licen[cs]e)?
llama-community      llama       llama (?:\\d )?(?:\\d )?community licen[cs]e
gemma-terms          gemma       gemma terms of use
nasa-1.3             nasa        nasa open source agreement
nokia                nokia       nokia open source licen[cs]e
sissl                sun         sun industry standards source licen[cs]e
spl-1.0              sun         sun public licen[cs]e
unlicense            unlicense   (?:the )?unlicense
wtfpl                wtfpl       wtfpl(?: licen[cs]e)?
"""

#: Creative Commons codes and names.
CREATIVE = """
cc-by-nc-nd-4.0      cc          cc by nc nd 4(?: 0)?
cc-by-nc-nd-3.0      cc          cc by nc nd 3(?: 0)?
cc-by-nc-nd          cc          cc by nc nd
cc-by-nc-sa-4.0      cc          cc by nc sa 4(?: 0)?
cc-by-nc-sa-3.0      cc          cc by nc sa 3(?: 0)?
cc-by-nc-sa          cc          cc by nc sa
cc-by-nc-4.0         cc          cc by nc 4(?: 0)?
cc-by-nc-3.0         cc          cc by nc 3(?: 0)?
cc-by-nc             cc          cc by nc
cc-by-nd-4.0         cc          cc by nd 4(?: 0)?
cc-by-nd-3.0         cc          cc by nd 3(?: 0)?
cc-by-nd             cc          cc by nd
cc-by-sa-4.0         cc          cc by sa 4(?: 0)?
cc-by-sa-3.0         cc          cc by sa 3(?: 0)?
cc-by-sa-2.5         cc          cc by sa 2 5
cc-by-sa             cc          cc by sa
cc-by-4.0            cc          cc by 4(?: 0)?
cc-by-3.0            cc          cc by 3(?: 0)?
cc-by-2.0            cc          cc by 2 0
cc0-1.0              cc0         cc0(?: 1(?: 0)?)?(?: universal)?
cc-by-nc-nd          commons     creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
cc-by-nc-sa          commons     creative commons attribution non ?commercial share ?alike
cc-by-nc             commons     creative commons attribution non ?commercial
cc-by-nd             commons     creative commons attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-sa             commons     creative commons attribution share ?alike
cc-by                commons     creative commons attribution
cc0-1.0              commons     creative commons (?:cc0|zero|public domain dedication)
cc-pdm               commons     creative commons public domain mark
cc-any               commons     creative commons licen[cs]e
"""

#: Short identifiers after a tag or beside the word license, and names without a version.
SHORT = """
spdx-tag             spdx        spdx licen[cs]e identifier
agpl-3.0             agpl        agpl ?v?3(?: 0)?(?: only| or later)?
agpl-any             agpl        agpl
lgpl-3.0             lgpl        lgpl ?v?3(?: 0)?(?: only| or later)?
lgpl-2.1             lgpl        lgpl ?v?2 1(?: only| or later)?
lgpl-2.0             lgpl        lgpl ?v?2(?: 0)?(?: only| or later)?
lgpl-any             lgpl        lgpl
gpl-3.0              gpl         (?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?
gpl-2.0              gpl         (?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?
gpl-any              gpl         (?:gnu )?gpl
mpl-2.0              mpl         mpl ?v?2 0
mpl-1.1              mpl         mpl ?v?1 1
epl-2.0              epl         epl ?v?2 0
epl-1.0              epl         epl ?v?1 0
cddl-any             cddl        cddl
cddl-any             development common development and distribution licen[cs]e
eupl-any             eupl        eupl
asl-2.0              asl         asl ?v?2 0
apache-any           apache      apache licen[cs]e
agpl-any             affero      affero general public licen[cs]e
lgpl-any             lesser      lesser general public licen[cs]e
lgpl-any             library     library general public licen[cs]e
gpl-any              general     (?:gnu )?general public licen[cs]e
gfdl-any             documentat  free documentation licen[cs]e
mpl-any              mozilla     mozilla public licen[cs]e
epl-any              eclipse     eclipse public licen[cs]e
eupl-any             european    european union public licen[cs]e
artistic-any         artistic    artistic licen[cs]e
bsd-any              bsd         bsd(?: style)? licen[cs]e
mit                  mit         licensed under (?:the )?mit
mit                  mit         licen[cs]e mit
apache-2.0           apache      licen[cs]e apache 2(?: 0)?
isc                  isc         licen[cs]e isc
"""

#: Statements of rights that name no license.
NOTICES = """
reserved             reserved    all rights reserved
reserved             reserved    some rights reserved
reserved             droits      tous droits réservés
reserved             vorbehalten alle rechte vorbehalten
reserved             derechos    todos los derechos reservados
public-domain        domain      (?:released|dedicated|placed) (?:in|into|to) the public domain
public-domain        domain      (?:is|are) in the public domain
proprietary          proprietary proprietary and confidential
proprietary          unauthori   unauthori[sz]ed (?:copying|use|reproduction|distribution)
proprietary          permission  without (?:the )?(?:prior |express )*written permission of
proprietary          reproduced  no part of this (?:publication|book|document|work) may be reproduced
copyright            copyright   copyright (?:c )?(?:19|20)\\d\\d
copyright            copyright   copyrighted (?:material|work)
non-commercial       commercial  for non ?commercial use only
research-only        research    for (?:academic|research)(?: and \\S+)? (?:use|purposes) only
personal-only        personal    for personal use only
no-training          training    may not be used (?:for|to) (?:the )?train(?:ing)?
eula                 agreement   end user licen[cs]e agreement
terms-of-use         terms       subject to (?:the|our) terms of (?:use|service)
some-license         licen       (?:licen[cs]ed|released|distributed|available) under (?:the terms of )?(?:the |an? )?(?:\\S+ ){0,4}licen[cs]e
"""

#: Sections with the confidence that a match of theirs gives.
SECTIONS = [(TEXTS, 0.98), (NAMES, 0.95), (CREATIVE, 0.95), (SHORT, 0.8), (NOTICES, 0.5)]
