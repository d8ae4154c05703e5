"""Plain prose in many languages passes the quality rules; junk doesn't. All texts are made up for the test."""

import pytest

from crease.llm import quality

PROSE = {
    "Polish": """Mecz zaczął się po południu, kiedy deszcz wreszcie przestał padać na murawę. Gospodarze długo nie mogli znaleźć
        rytmu, ale ich kapitan został na boisku do końca i spokojnie zbierał punkty. Kibice wracali do domów zadowoleni, bo dawno
        nie widzieli tak wyrównanej gry. Trener powiedział, że drużyna jest gotowa na następny tydzień, choć kilku zawodników
        narzeka jeszcze na zmęczenie.""",
    "Finnish": """Ottelu alkoi iltapäivällä, kun sade oli viimein lakannut ja kenttä ehti kuivua. Kotijoukkue ei löytänyt rytmiään
        pitkään aikaan, mutta kapteeni pysyi rauhallisena loppuun asti. Katsojat lähtivät kotiin tyytyväisinä, sillä näin tasaista
        peliä ei ollut nähty vuosiin. Valmentaja sanoi, että joukkue on valmis ensi viikkoon, vaikka muutama pelaaja valittaa vielä
        väsymystä ja yksi heistä on kipeä. Seuraava peli pelataan vieraissa, ja matka on pitkä.""",
    "Turkish": """Maç öğleden sonra, yağmur nihayet durduğunda başladı ve saha yavaş yavaş kurudu. Ev sahibi takım uzun süre ritmini
        bulamadı, ama kaptan sonuna kadar sakin kaldı. Seyirciler eve mutlu döndü, çünkü yıllardır böyle dengeli bir oyun görmemişlerdi.
        Antrenör takımın gelecek hafta için hazır olduğunu söyledi. Birkaç oyuncu hâlâ yorgun, bu yüzden yarın antrenman yok. Sonraki
        karşılaşma deplasmanda ve yol oldukça uzun, bir gün önce gidecekler.""",
    "Indonesian": """Pertandingan dimulai sore hari setelah hujan akhirnya berhenti dan lapangan mulai kering. Tim tuan rumah lama tidak
        menemukan irama, tetapi kapten mereka tetap tenang sampai akhir. Para penonton pulang dengan senang karena sudah lama tidak
        melihat permainan yang begitu seimbang. Pelatih berkata bahwa tim siap untuk minggu depan, walaupun beberapa pemain masih
        mengeluh lelah dan satu orang sedang sakit. Perjalanan berikutnya cukup jauh.""",
    "Swahili": """Mechi ilianza mchana baada ya mvua kukoma na uwanja kukauka polepole. Timu ya nyumbani haikupata mwendo wake kwa muda
        mrefu, lakini nahodha alibaki mtulivu hadi mwisho. Watazamaji walirudi nyumbani wakiwa na furaha kwa sababu hawakuwa wameona
        mchezo mzuri kama huo kwa miaka mingi. Kocha alisema kwamba timu ni tayari kwa wiki ijayo, ingawa wachezaji wachache bado
        wanalalamika kuhusu uchovu wa safari ndefu.""",
    "Russian": """Матч начался после обеда, когда дождь наконец прекратился и поле немного просохло. Хозяева долго не могли найти свой
        ритм, но капитан оставался спокойным до самого конца. Зрители возвращались домой довольными, потому что давно не видели такой
        равной игры. Тренер сказал, что команда готова к следующей неделе, хотя несколько игроков ещё жалуются на усталость. Дорога на
        выездную встречу будет долгой, поэтому они поедут заранее.""",
    "Korean": """경기는 오후에 비가 마침내 그치고 운동장이 조금 마른 뒤에 시작되었다. 홈 팀은 오랫동안 리듬을 찾지 못했지만 주장은 끝까지
        침착했다. 관중들은 이렇게 팽팽한 경기를 오랜만에 보았기 때문에 기쁜 마음으로 집에 돌아갔다. 감독은 몇몇 선수가 아직 피곤하다고
        말했지만 다음 주 준비는 모두 끝났다고 했다. 다음 시합은 먼 도시에서 열리고 선수들은 하루 일찍 떠날 예정이다. 팬들도 함께
        버스를 타고 갈 것이다.""",
}
JUNK = {
    "codes": " ".join(f"kx{k * 7919 % 9973} zq{k}" for k in range(60)),
    "names": " ".join(f"{a}{b}" for a in ("Bor", "Kel", "Tim", "Vas", "Wix", "Jup", "Gla", "Fen") for b in ("don", "ram", "sky", "top", "ula", "vik", "wen", "xor")),
    "signs": "🔥 " * 3 + " ".join(f"sale{k} 🔥{k}" for k in range(40)),
}


@pytest.mark.parametrize("texts,kept", [(PROSE, True), (JUNK, False)])
def test_verdicts(spark, texts, kept):
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    assert all(r.n_words >= 50 for r in found.values()), {k: r.n_words for k, r in found.items()}
    assert {k: r.kept for k, r in found.items()} == dict.fromkeys(texts, kept)
