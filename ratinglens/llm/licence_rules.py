"""Hand-written rules for detecting licences and rights notices, in priority order.

Each rule is one line: a label, a keyword and a regular expression. The expression is matched against
whole words, lower-cased and joined by single spaces, so "GPL-2.0+" becomes ``gpl 2 0``. It is evaluated
only on texts that contain the keyword as a word. ``~`` matches an optional "version" or "v", and ``_``
matches a gap of up to six words. "licence" is treated as "license" throughout.
"""

import re
from typing import NamedTuple

# Phrases that are always reported, even when another match overlaps them.
_BASE = """
cc-by      cc        cc by
gpl        general   general public license
reserved   reserved  all rights reserved
"""

# False positives that resemble a licence. They suppress any matches they contain and are not reported.
_EXCLUSIONS = r"""
none  not        not (?:licensed|released|distributed|available|covered) (?:under|by) (?:the |an? )?(?:gnu )?\S+(?: license)?(?: ~\d(?: \d)?)?
none  longer     no longer (?:licensed|released|distributed|available) under (?:the |an? )?(?:gnu )?\S+(?: license)?(?: ~\d(?: \d)?)?
none  domain     not (?:yet )?in the public domain
none  domain     public domain names?
none  fair       fair use (?:policy|policies|limits?)
none  compatible (?:a|l)?gpl(?: ?~\d(?: \d)?)? compatible
"""

# Sentences from licence texts and standard licence headers.
_WORDING = r"""
agpl-3.0       affero        gnu affero general public license as published by the free software foundation (?:either )?version 3
lgpl-3.0       lesser        gnu lesser general public license as published by the free software foundation (?:either )?version 3
lgpl-2.1       lesser        gnu lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-2.0       library       gnu library general public license as published by the free software foundation (?:either )?version 2
gpl-3.0        gnu           gnu general public license as published by the free software foundation (?:either )?version 3
gpl-2.0        gnu           gnu general public license as published by the free software foundation (?:either )?version 2
gpl-1.0        gnu           gnu general public license as published by the free software foundation (?:either )?version 1
gfdl           invariant     with no invariant sections no front cover texts and no back cover texts
apache-2.0     asf           licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0     apache        apache license ~2 0 the license you may not use this file except in compliance
apache-1.1     apache        this product includes software developed by the apache software foundation
json           evil          the software shall be used for good not evil
bsl-1.0        hereby        permission is hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1        hereby        permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode        hereby        permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files
ncsa           hereby        permission is hereby granted free of charge to any person obtaining a copy of this software _ to deal with the software
mit            hereby        permission is hereby granted free of charge to any person obtaining a copy
isc            hereby        permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
0bsd           hereby        permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
postgresql     hereby        for any purpose without fee and without a written agreement is hereby granted
hpnd           hereby        distribute this software and its documentation for any purpose and without fee is hereby granted
bsd-4-clause   advertising   all advertising materials mentioning features or use of this software must display
bsd-3-clause   endorse       neither the names? of _ nor the names of _ may be used to endorse or promote products
bsd            redistribution redistribution and use in source and binary forms with or without modification are permitted
zlib           misrepresented the origin of this software must not be misrepresented
mpl-2.0        mozilla       this source code form is subject to the terms of the mozilla public license ~2 0
mpl-1.1        mozilla       the contents of this file are subject to the mozilla public license ~1 1
unlicense      unencumbered  this is free and unencumbered software released into the public domain
cc0-1.0        waived        has waived all copyright and related or neighbou?ring rights
beerware       beer          you can buy me a beer in return
openssl        openssl       this product includes software developed by the openssl project
php            php           this product includes php(?: software)? freely available from
fsfap          royalty       copying and distribution of this file with or without modification are permitted in any medium without royalty
fsful          unlimited     gives unlimited permission to copy (?:and or )?distribute (?:and modify )?it
blessing       blessing      in place of a legal notice here is a blessing
ogl-uk         sector        contains public sector information licensed under the open government license
classpath-exception link     give you permission to link this library with independent modules
"""

# Licence URLs.
_ADDRESSES = r"""
cc-by-nc-nd    creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa
cc-by-nc       creativecommons  creativecommons org licenses by nc
cc-by-nd       creativecommons  creativecommons org licenses by nd
cc-by-sa       creativecommons  creativecommons org licenses by sa
cc-by          creativecommons  creativecommons org licenses by
cc0-1.0        creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
apache-2.0     apache        apache org licenses license 2 0
agpl-3.0       gnu           gnu org licenses agpl(?: 3 0)?
lgpl-2.1       gnu           gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0       gnu           gnu org licenses lgpl(?: 3 0)?
gpl-2.0        gnu           gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0        gnu           gnu org licenses gpl(?: 3 0)?
gfdl           gnu           gnu org (?:licenses|copyleft) fdl
mit            opensource    opensource org licenses? mit
bsd-3-clause   opensource    opensource org licenses? bsd 3 clause
bsd-2-clause   opensource    opensource org licenses? bsd 2 clause
isc            opensource    opensource org licenses? isc
mpl-2.0        mozilla       mozilla org (?:en us )?mpl 2 0
epl-2.0        eclipse       eclipse org legal epl (?:2 0|v20)
epl-1.0        eclipse       eclipse org legal epl v10
bsl-1.0        boost         boost org license 1 0 txt
unlicense      unlicense     unlicense org
odbl           opendatacommons  opendatacommons org licenses odbl
odc-by         opendatacommons  opendatacommons org licenses by
pddl           opendatacommons  opendatacommons org licenses pddl
ofl-1.1        sil           scripts sil org ofl
"""

# Full names, most specific first.
_NAMES = r"""
agpl-3.0       affero        (?:gnu )?affero (?:general public license|gpl) (?:agpl )?~3(?: 0)?
agpl-1.0       affero        affero general public license ~1(?: 0)?
agpl           affero        (?:gnu )?affero (?:general public license|gpl)
lgpl-3.0       lesser        (?:gnu )?lesser (?:general public license|gpl) (?:lgpl )?~3(?: 0)?
lgpl-2.1       lesser        (?:gnu )?lesser (?:general public license|gpl) (?:lgpl )?~2 1
lgpl-2.0       library       (?:gnu )?library general public license(?: ~2(?: 0)?)?
lgpl           lesser        (?:gnu )?lesser (?:general public license|gpl)(?: ~\d)?
gpl-3.0        general       (?:gnu )?general public license (?:gpl )?~3(?: 0)?
gpl-2.0        general       (?:gnu )?general public license (?:gpl )?~2(?: 0)?
gpl-1.0        general       (?:gnu )?general public license (?:gpl )?~1(?: 0)?
gpl-3.0        gnu           version 3 of the gnu general public license
gpl-2.0        gnu           version 2 of the gnu general public license
gfdl-1.3       gnu           gnu free documentation license ~1 3
gfdl-1.2       gnu           gnu free documentation license ~1 2
gfdl           gnu           gnu (?:free documentation license|fdl)
gpl            gnu           license publique générale (?:de )?gnu
gpl            gnu           licencia pública general (?:de )?gnu
apache-2.0     apache        apache (?:software )?license ~2(?: 0)?
apache-2.0     apache        apache ~2(?: 0)? licensed?
apache-1.1     apache        apache (?:software )?license ~1 1
apache-1.0     apache        apache (?:software )?license ~1 0
apache         apache        apache (?:software )?license
mit-0          mit           mit no attribution(?: license)?
mit            mit           mit (?:x11 |expat |style )?licensed?
mit            expat         expat license
mit            mit           (?:der|die) mit lizenz
mit            licencia      licencia mit
x11            x11           x11 license
bsd-4-clause   bsd           (?:4 clause|four clause|original) bsd(?: license)?
bsd-3-clause   bsd           (?:3 clause|three clause|new|modified|revised) bsd(?: license)?
bsd-2-clause   bsd           (?:2 clause|two clause|simplified) bsd(?: license)?
bsd-2-clause   freebsd       freebsd license
0bsd           bsd           (?:zero clause bsd|bsd zero clause)(?: license)?
bsd            bsd           bsd (?:style |like )?licensed?
isc            isc           isc licensed?
mpl-2.0        mozilla       mozilla public license (?:mpl )?~2(?: 0)?
mpl-1.1        mozilla       mozilla public license (?:mpl )?~1 1
mpl-1.0        mozilla       mozilla public license (?:mpl )?~1 0
mpl            mozilla       mozilla public license
npl            netscape      netscape public license
epl-2.0        eclipse       eclipse public license (?:epl )?~2(?: 0)?
epl-1.0        eclipse       eclipse public license (?:epl )?~1(?: 0)?
epl            eclipse       eclipse public license
bsd-3-clause   eclipse       eclipse distribution license
cddl-1.1       distribution  common development and distribution license (?:cddl )?~1 1
cddl           distribution  common development and distribution license
cpal           attribution   common public attribution license
cpl            common        common public license
ipl            ibm           ibm public license
eupl-1.2       european      european union public license (?:eupl )?~1 2
eupl-1.1       european      european union public license (?:eupl )?~1 1
eupl           european      european union public license
artistic-2.0   artistic      artistic license ~2(?: 0)?
artistic       artistic      (?:perl|clarified|under the) artistic license
artistic       perl          under the same terms as perl itself
bsl-1.0        boost         boost software license
ms-pl          microsoft     microsoft public license
ms-rl          microsoft     microsoft reciprocal license
apsl           apple         apple public source license
afl            academic      academic free license
osl            open          open software license
ecl            educational   educational community license
upl            permissive    universal permissive license
ncsa           ncsa          ncsa open source license
python         python        python software foundation license
php            php           php license
ruby           ruby          ruby license
postgresql     postgresql    postgresql license
openssl        openssl       openssl license
oldap          openldap      openldap public license
zlib           zlib          zlib (?:libpng )?license
zpl            zope          zope public license
qpl            q             q public license
sleepycat      sleepycat     sleepycat license
vim            vim           vim license
w3c            w3c           w3c (?:software|document)(?: and document)?(?: notice and)? license
lppl           latex         latex project public license
ofl-1.1        font          (?:sil )?open font license
ufl            ubuntu        ubuntu font license
nosa           nasa          nasa open source agreement
mulanpsl       mulan         mulan (?:permissive software license|psl)
blueoak        oak           blue oak model license
cern-ohl       cern          cern (?:open hardware license|ohl)
cecill-b       cecill        cecill b
cecill-c       cecill        cecill c
cecill         cecill        cecill
hippocratic    hippocratic   hippocratic license
busl           business      business source license
sspl           server        server side public license
elastic        elastic       elastic license
fsl            functional    functional source license
polyform-nc    polyform      polyform noncommercial
polyform       polyform      polyform (?:shield|strict|perimeter|small business|internal use|free trial)
commons-clause commons       commons clause
openrail       rail          (?:creativeml |bigscience |bigcode )?open rail(?: m)? license
openrail       responsible   responsible ai license
llvm-exception llvm          with llvm exceptions?
classpath-exception classpath  classpath exception
gcc-exception  gcc           gcc runtime library exception
cc-by-nc-nd    attribution   (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa    attribution   (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc       attribution   (?:creative commons )?attribution non ?commercial
cc-by-nd       attribution   (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-sa       attribution   (?:creative commons )?attribution share ?alike
cc-by-nc-nd    attribution   (?:creative commons )?attribution pas d[ ’]utilisation commerciale pas de modifications?
cc-by-nc-sa    attribution   (?:creative commons )?attribution pas d[ ’]utilisation commerciale partage dans les mêmes conditions
cc-by-nc       attribution   (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nd       attribution   (?:creative commons )?attribution pas de modifications?
cc-by-sa       attribution   (?:creative commons )?attribution partage dans les mêmes conditions
cc-by          attribution   creative commons attribution
cc-by-nc-nd    namensnennung (?:creative commons )?namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa    namensnennung (?:creative commons )?namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc       namensnennung (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nd       namensnennung (?:creative commons )?namensnennung keine ?bearbeitung(?:en)?
cc-by-sa       namensnennung (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by          namensnennung creative commons namensnennung
cc-by-nc-nd    commons       creative commons (?:atribución|reconocimiento) no ?comercial sin ?(?:derivadas|obra ?derivada)
cc-by-nc-sa    commons       creative commons (?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc       commons       creative commons (?:atribución|reconocimiento) no ?comercial
cc-by-nd       commons       creative commons (?:atribución|reconocimiento) sin ?(?:derivadas|obra ?derivada)
cc-by-sa       commons       creative commons (?:atribución|reconocimiento) compartir ?igual
cc-by          commons       creative commons (?:atribución|reconocimiento)
cc0-1.0        commons       creative commons (?:zero|cc0|public domain dedication)
cc0-1.0        cc0           cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
pddl           dedication    public domain dedication and license
odbl           database      open database license
odc-by         commons       open data commons attribution license
cdla-permissive community    community data license agreement permissive
cdla-sharing   community     community data license agreement sharing
ogl-canada     government    open government license canada
ogl-uk         government    open government license
etalab         ouverte       license ouverte
dl-de          datenlizenz   datenlizenz deutschland
fal            art           (?:free art license|license art libre)
opl            publication   open publication license
open-game      game          open game license
"""

# Short identifiers, as used in package metadata and badges.
_IDENTIFIERS = r"""
cc-by-nc-nd    cc            cc by nc nd
cc-by-nc-sa    cc            cc by nc sa
cc-by-nc       cc            cc by nc
cc-by-nd       cc            cc by nd
cc-by-sa       cc            cc by sa
agpl-3.0       agpl          agpl ~3(?: 0)?
agpl-3.0       agplv3        agplv3
lgpl-3.0       lgpl          lgpl ~3(?: 0)?
lgpl-3.0       lgplv3        lgplv3
lgpl-2.1       lgpl          lgpl ~2 1
lgpl-2.1       lgplv2        lgplv2 1
lgpl-2.0       lgpl          lgpl ~2(?: 0)?
lgpl-2.0       lgplv2        lgplv2
gpl-3.0        gpl           (?:gnu )?gpl ~3(?: 0)?
gpl-3.0        gplv3         gplv3
gpl-2.0        gpl           (?:gnu )?gpl ~2(?: 0)?
gpl-2.0        gplv2         gplv2
agpl           agpl          agpl
lgpl           lgpl          lgpl
gpl            gpl           (?:gnu gpl|gpl licensed?|under the gpl)
gfdl           gfdl          gfdl
apache-2.0     apache        (?:identifier|license|under(?: the)?) apache ~2(?: 0)?
mit-0          mit           (?:identifier|license) mit 0
mit            mit           (?:license identifier|license|(?:licensed|released) under(?: the)?) mit
bsd-4-clause   bsd           bsd 4 clause
bsd-3-clause   bsd           bsd 3 clause
bsd-2-clause   bsd           bsd 2 clause
0bsd           0bsd          0bsd
isc            isc           license (?:identifier )?isc
zlib           zlib          license (?:identifier )?zlib
mpl-2.0        mpl           mpl ~2 0
mpl-1.1        mpl           mpl ~1 1
epl-2.0        epl           epl ~2 0
epl-1.0        epl           epl ~1 0
eupl-1.2       eupl          eupl ~1 2
eupl           eupl          eupl
cddl           cddl          cddl (?:~1 [01]|license)
afl            afl           afl ~(?:3 0|2 1) license
osl            osl           osl ~3 0
bsl-1.0        bsl           bsl 1 0
busl           busl          busl 1 1
sspl           sspl          sspl
ms-pl          pl            ms pl
ms-rl          rl            ms rl
ofl-1.1        ofl           ofl ~1 1
lppl           lppl          lppl
python         psf           psf (?:license|2 0)
artistic-2.0   artistic      artistic 2 0
odbl           odbl          odbl
odc-by         odc           odc by
pddl           pddl          (?:odc pddl|pddl 1 0)
cdla-permissive cdla         cdla permissive
cdla-sharing   cdla          cdla sharing
openrail       openrail      openrail
wtfpl          wtfpl         wtfpl
beerware       beerware      beerware
unlicense      unlicense     (?:the|license|identifier) unlicense
"""

# Rights notices that do not name a licence.
_NOTICES = r"""
reserved       vorbehalten   alle rechte vorbehalten
reserved       droits        tous droits r[ée]serv[ée]s
reserved       derechos      todos los derechos reservados
reserved       derechos      reservados todos los derechos
reserved       diritti       tutti i diritti (?:sono )?riservati
reserved       direitos      todos os direitos reservados
reserved       voorbehouden  alle rechten voorbehouden
reserved       wszelkie      wszelkie prawa zastrzeżone
some-reserved  reserved      some rights reserved
creative-commons commons     creative commons(?: licensed?)?
no-copying     reproduced    no part of this _ may be (?:used or )?reproduced
no-copying     redistributed may not be _ (?:or|and) redistributed
no-copying     prohibited    unauthori[sz]ed (?:copying|reproduction|distribution|duplication) _ prohibited
no-copying     reproduced    (?:not|never) be _ reproduced _ without _ (?:permission|consent)
no-copying     nachdruck     nachdruck _ (?:verboten|nur mit (?:schriftlicher )?genehmigung)
no-copying     interdite     reproduction _ interdite
no-copying     prohibida     prohibida (?:su|la) reproducción
no-training    train         not be used to train _ (?:models?|ai|artificial intelligence)
no-training    mining        text and data mining _ (?:prohibited|reserved|not permitted)
non-commercial commercial    for (?:personal (?:and |or )?)?non commercial (?:use|purposes) only
non-commercial noncommercial for (?:personal (?:and |or )?)?noncommercial (?:use|purposes) only
non-commercial commercial    not for commercial use
non-commercial personal      for personal use only
proprietary    proprietary   (?:proprietary and confidential|confidential and proprietary)
eula           agreement     end user license agreement
crown-copyright crown        crown copyright
public-domain  domain        (?:released|placed|dedicated|donated) (?:in|into|to) the public domain
public-domain  domain        this \S+ is in the public domain
public-domain  domain        public domain mark
public-domain  government    work of the (?:u s|us|united states) (?:federal )?government
fair-use       fair          (?:under|constitutes(?: a)?|qualifies as) fair use
by-permission  permission    (?:reprinted|reproduced|used) (?:by|with) (?:kind )?permission
copyright      copyright     copyright (?:c |© ?)?(?:19|20)\d\d
copyright      ©             © (?:19|20)\d\d
"""

EXCLUSION_LABEL = "none"


class Rule(NamedTuple):
    """A licence detection rule. ``confidence`` is how likely its label is to apply to a matching text."""

    label: str
    keyword: str
    pattern: str
    confidence: float
    base: bool = False


def _parse_rules(table: str, confidence: float, base: bool = False) -> list[Rule]:
    rules = []
    for label, keyword, pattern in (
        line.split(maxsplit=2) for line in table.strip().splitlines()
    ):
        if not base:
            pattern = re.sub(r"\blicense", "licen[cs]e", pattern).replace(
                "~", "(?:version |ver |v ?)?"
            )
        rules.append(
            Rule(
                label,
                keyword,
                pattern.replace("_ ", r"(?:\S+ ){0,6}?"),
                confidence,
                base,
            )
        )
    return rules


RULES = (
    *_parse_rules(_BASE, 0.5, base=True),
    *_parse_rules(_EXCLUSIONS, 0.0),
    *_parse_rules(_WORDING, 0.99),
    *_parse_rules(_ADDRESSES, 0.95),
    *_parse_rules(_NAMES, 0.9),
    *_parse_rules(_IDENTIFIERS, 0.8),
    *_parse_rules(_NOTICES, 0.6),
)
